"""Scoring discharge records against a score set.

:func:`score_visits` is a left equi-join on the code that keeps every visit
column and appends the nine scores.  Codes the set does not list, and NULL
codes, get 0 for every score and 1 for ``unc``; matching is exact.  The score
set is joined through :func:`edscoring.operators.joins.lookup_join`, so visits
are never shuffled while the set is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edscoring.functions.columns import normalize_dx, score_lit
from edscoring.operators.joins import lookup_join
from edscoring.schema import SCORE, SCORE_SET_COLUMNS, SCORES

DEFAULTS = {c: (1 if c == "unc" else 0) for c in SCORES}
"""Score of a visit whose code is not in the set: unclassified."""


def conform_scores(df: DataFrame, reject_null_dx: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Order and type the 12 score-set columns; optionally fail on a NULL code.

    Columns named in ``keep`` are passed through unchanged in front.
    """
    dx = F.col("dx").cast("string")
    if reject_null_dx:
        dx = F.when(dx.isNull(), F.raise_error(F.lit("score set has a NULL dx"))).otherwise(dx)
    cols = [F.col(c) for c in keep] + [dx.alias("dx")]
    cols += [F.col(c).cast("string").alias(c) for c in ("dxname", "dxshort")]
    cols += [F.col(c).cast(SCORE).alias(c) for c in SCORES]
    return df.select(*cols)


def latest_visits(visits: DataFrame) -> DataFrame:
    """The latest version of each visit: the row with the greatest ``received_at`` per ``visit_id``.

    Rows tying on both are identical copies, so which one survives does not
    matter.  Spark plans ``row_number() = 1`` with a partial group limit
    before the shuffle, so resends are dropped map-side.
    """
    w = Window.partitionBy("visit_id").orderBy(F.col("received_at").desc())
    return visits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def score_visits(
    visits: DataFrame,
    scores: DataFrame,
    dx_col: str = "dx",
    prefix: str = "",
    matched_col: str | None = None,
    scores_rows: int | None = None,
    extra_keys: dict[str, Column] | None = None,
) -> DataFrame:
    """Append the nine scores of the row of ``scores`` whose ``dx`` equals the visit's code.

    Every visit row is kept with its columns unchanged; a visit matching k
    score rows appears k times (guard the set with
    :func:`edscoring.operators.checks.assert_primary_key`).  Scores are named
    ``prefix + score``; a clash with a visit column is an error.  A missing
    or NULL score becomes 0, ``unc`` becomes 1.  ``matched_col`` adds a
    boolean that tells whether a score row matched.  ``extra_keys`` maps
    further score-set columns to visit-side expressions that must also be
    equal (for example the score file to use).  ``scores_rows`` is the known
    row count of ``scores``, which spares the size check a job.
    """
    out_names = [prefix + c for c in SCORES] + ([matched_col] if matched_col else [])
    clash = [c for c in out_names if c in visits.columns]
    if clash:
        raise ValueError(f"visit columns {clash} clash with score columns; pass a prefix")
    extra_keys = extra_keys or {}
    key_names = ["_score_dx"] + [f"_score_{k}" for k in extra_keys]
    side = scores.select(
        F.col("dx").alias("_score_dx"),
        *[F.col(k).alias(f"_score_{k}") for k in extra_keys],
        *[F.col(c).alias(f"_s_{c}") for c in SCORES],
        F.lit(True).alias("_s_matched"),
    )
    keyed = visits.withColumn("_score_dx", F.col(dx_col))
    for k, expr in extra_keys.items():
        keyed = keyed.withColumn(f"_score_{k}", expr)
    joined = lookup_join(keyed, side, key_names, "left", small_rows=scores_rows)
    cols = [F.col(c) for c in visits.columns]
    cols += [F.coalesce(F.col(f"_s_{c}"), score_lit(DEFAULTS[c])).alias(prefix + c) for c in SCORES]
    if matched_col:
        cols.append(F.col("_s_matched").isNotNull().alias(matched_col))
    return joined.select(*cols)


def complete_scores(visits: DataFrame, scores: DataFrame, scores_rows: int | None = None) -> DataFrame:
    """Score the visits that have no scores yet; those that have some keep them."""
    if SCORES[0] not in visits.columns:
        return score_visits(visits, scores, scores_rows=scores_rows)
    found = score_visits(visits, scores, prefix="_new_", scores_rows=scores_rows)
    return found.select(*[F.coalesce(c, f"_new_{c}").alias(c) if c in SCORES else F.col(c) for c in visits.columns])


def listed_codes(scores: DataFrame) -> DataFrame:
    """The codes of a score set, as ``_score_dx`` with a marker column (may repeat)."""
    return scores.select(F.col("dx").alias("_score_dx"), F.lit(True).alias("_listed"))


def quarantine_unscorable(visits: DataFrame, scores: DataFrame) -> DataFrame:
    """Visits whose code is missing (NULL or empty) or not listed, with a ``reason``.

    Matching visits are dropped, so repeated codes in the set cannot
    duplicate anything here.
    """
    keyed = visits.withColumn("_score_dx", F.col("dx"))
    joined = lookup_join(keyed, listed_codes(scores), ["_score_dx"], "left")
    missing = F.col("dx").isNull() | (F.col("dx") == F.lit(""))
    reason = F.when(missing, F.lit("missing")).otherwise(F.lit("not_in_set"))
    return joined.where(missing | F.col("_listed").isNull()).select(
        *[F.col(c) for c in visits.columns], reason.alias("reason")
    )


def unmatched_code_counts(visits: DataFrame, scores: DataFrame) -> DataFrame:
    """Visits per raw code that the score set does not list (NULL is one group).

    Visits are first counted per code, with map-side partial aggregation, so
    only one row per distinct code meets the score set.
    """
    per_code = visits.groupBy("dx").agg(F.count(F.lit(1)).alias("visits"))
    keyed = per_code.withColumnRenamed("dx", "_score_dx")
    joined = lookup_join(keyed, listed_codes(scores), ["_score_dx"], "left")
    return joined.where(F.col("_listed").isNull()).select(F.col("_score_dx").alias("dx"), "visits")


def secondary_code_counts(visits: DataFrame, scores: DataFrame, scores_rows: int | None = None) -> DataFrame:
    """Per visit: secondary codes sent, how many the score set lists, and how many it classifies.

    ``visits`` holds one row per ``visit_id`` (see :func:`latest_visits`).
    Each code of ``other_dx`` is matched after removing its periods; a code is
    classified when its row's ``unc`` is not 1 (a NULL ``unc`` counts as 1).
    Visits without secondary codes keep a row with zero counts.  The codes are
    exploded next to their visit and looked up in the (size-checked,
    broadcast) score set, so the count per visit runs on the partitioning
    the visits already have.
    """
    codes = visits.select("visit_id", "facility_id", F.explode_outer("other_dx").alias("_code"))
    keyed = codes.withColumn("_score_dx", normalize_dx(F.col("_code")))
    side = scores.select(
        F.col("dx").alias("_score_dx"),
        F.lit(True).alias("_listed"),
        (F.coalesce(F.col("unc"), score_lit(1)) != score_lit(1)).alias("_classified"),
    )
    joined = lookup_join(keyed, side, ["_score_dx"], "left", small_rows=scores_rows)
    return joined.groupBy("visit_id", "facility_id").agg(
        F.count("_code").alias("secondary_codes"),
        F.count(F.when(F.col("_listed"), 1)).alias("secondary_listed"),
        F.count(F.when(F.col("_classified"), 1)).alias("secondary_classified"),
    )


def score_set_columns(df: DataFrame) -> DataFrame:
    return df.select(*SCORE_SET_COLUMNS)
