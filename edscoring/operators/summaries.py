"""Reports over scored visits.

The nine scores of a visit are its expected share of each ED class, so a
group's class totals are plain sums.  Every report groups with Spark's
partial (map-side) aggregation, so a facility or code holding a third of all
visits is reduced inside each task before anything is shuffled; windows
run only over the small per-group results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edscoring.functions.columns import MICROS_PER_HOUR, utc_date
from edscoring.operators.joins import lookup_join
from edscoring.schema import SCORE, SCORE_SUM, SCORES

TOP_K = 10
FREQUENT_VISITS = 4
LATE_AFTER_HOURS = 24
REVISIT_HOURS = 72


def class_totals(scored: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Per group: ``visits`` (scored rows) and ``sum_<score>`` for the nine scores."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visits"), *[F.sum(c).alias(f"sum_{c}") for c in SCORES]
    )


def class_shares(scored: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Per group: ``visits`` and ``share_<score>`` = sum of the score / visits, as doubles."""
    totals = class_totals(scored, keys)
    group_cols = totals.columns[: len(keys)]
    return totals.select(
        *group_cols,
        "visits",
        *[(F.col(f"sum_{c}") / F.col("visits")).cast("double").alias(f"share_{c}") for c in SCORES],
    )


def top_codes(scored: DataFrame, group: str, score: str = "noner", k: int = TOP_K) -> DataFrame:
    """Per ``group``, the ``k`` codes with the largest total ``score`` (ties by code, binary order)."""
    per_code = (
        scored.where(F.col("dx").isNotNull())
        .groupBy(group, "dx")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum(score).alias(f"{score}_total"))
    )
    w = Window.partitionBy(group).orderBy(F.col(f"{score}_total").desc(), F.col("dx").asc())
    ranked = per_code.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group, "rank", "dx", "visits", f"{score}_total")


def frequent_patients(scored: DataFrame, min_visits: int = FREQUENT_VISITS) -> DataFrame:
    """Patients with at least ``min_visits`` visits in a UTC calendar year, with class totals."""
    known = scored.where(F.col("patient_id").isNotNull())
    totals = class_totals(known, ["patient_id", F.year(utc_date(F.col("discharge_at"))).alias("year")])
    return totals.where(F.col("visits") >= min_visits)


def unmatched_shares(scored: DataFrame, keys: Sequence[str | Column], matched_col: str = "matched") -> DataFrame:
    """Per group: visits, visits whose code the file does not list, listed visits with ``unc = 1``.

    ``scored`` carries the boolean ``matched_col`` from scoring.  Telling
    unlisted codes (a coding or feed problem) apart from listed but
    unclassified ones (a gap in the score set) shows which one drifts.
    """
    matched = F.col(matched_col)
    totals = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(~matched, 1)).alias("unmatched"),
        F.count(F.when(matched & (F.col("unc") == 1), 1)).alias("unclassified"),
    )
    return totals.withColumn("share_unmatched", (F.col("unmatched") / F.col("visits")).cast("double"))


def rolling_share(scored: DataFrame, group: str = "facility_id", days: int = 7, score: str = "noner") -> DataFrame:
    """Per group and visit day, visits and ``score`` total over that day and the ``days - 1`` before."""
    daily = scored.groupBy(group, utc_date(F.col("discharge_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("_visits"), F.sum(score).alias("_total")
    )
    w = Window.partitionBy(group).orderBy(F.unix_date(F.col("day"))).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        group,
        "day",
        F.sum("_visits").over(w).alias(f"visits_{days}d"),
        F.sum("_total").over(w).cast(SCORE_SUM).alias(f"{score}_{days}d"),
    )
    return rolled.withColumn(
        f"share_{days}d", (F.col(f"{score}_{days}d") / F.col(f"visits_{days}d")).cast("double")
    )


def late_arrivals(visits: DataFrame, group: str = "facility_id", late_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per group: rows, rows received more than ``late_hours`` after discharge, and the largest delay."""
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("discharge_at"))
    late_us = late_hours * 3_600_000_000
    return visits.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay_us > F.lit(late_us), 1)).alias("late"),
        (F.max(delay_us) / F.lit(3_600_000_000)).cast("double").alias("max_delay_hours"),
    )


def version_mismatches(visits: DataFrame, expected: Column) -> DataFrame:
    """Rows whose stated code version is NULL or differs from ``expected``."""
    tagged = visits.select("visit_id", "discharge_at", "dx", "dx_version", expected.alias("expected_version"))
    return tagged.where(
        F.col("dx_version").isNull() | (F.col("dx_version") != F.col("expected_version"))
    )


def _scaled(count: Column, score: Column) -> Column:
    """``count * score`` exactly; the count is narrowed so the product keeps 20 decimals."""
    return count.cast("decimal(15,0)") * score


def every_file(visits: DataFrame, totals: DataFrame, files: DataFrame) -> DataFrame:
    """``totals`` behind the number of all ``visits``, with a row of zeros for each of ``files`` that has none."""
    zeros = [F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in totals.dtypes if c != "file_name"]
    number = visits.agg(F.count(F.lit(1))).scalar()
    return files.join(totals, "file_name", "left").select("file_name", number.alias("visits"), *zeros)


def listed_code_counts(visits: DataFrame, scores: DataFrame) -> DataFrame:
    """Rows of ``scores`` whose code some of ``visits`` have, with their number ``_n``.

    Counting first means the lookup touches one row per distinct code
    instead of one per visit.
    """
    return lookup_join(visits.groupBy("dx").agg(F.count(F.lit(1)).alias("_n")), scores, ["dx"], "inner")


def class_totals_by_file(visits: DataFrame, scores: DataFrame, files: DataFrame) -> DataFrame:
    """Per score file: visits and exact class totals of ``visits`` scored against that file.

    ``scores`` lists a code once per file; ``files`` has each ``file_name``
    once.  Visits that a file doesn't list add 1 each to its ``unc`` total.
    """
    sums = []
    for c in SCORES:
        default = F.lit("1" if c == "unc" else "0").cast(SCORE)
        sums.append(F.sum(_scaled(F.col("_n"), F.coalesce(F.col(c), default))).cast(SCORE_SUM).alias(f"sum_{c}"))
    totals = listed_code_counts(visits, scores).groupBy("file_name").agg(F.sum("_n").alias("_matched"), *sums)
    unlisted = (F.col("visits") - F.col("_matched")).cast(SCORE_SUM)
    return (
        every_file(visits, totals, files)
        .withColumn("sum_unc", (F.col("sum_unc") + unlisted).cast(SCORE_SUM))
        .drop("_matched")
    )


def coverage_by_file(visits: DataFrame, scores: DataFrame, files: DataFrame) -> DataFrame:
    """Per score file: visits, visits whose code it lists, and visits it lists with ``unc = 0``."""
    totals = listed_code_counts(visits, scores).groupBy("file_name").agg(
        F.sum("_n").alias("matched"),
        F.sum(F.when(F.col("unc") == 0, F.col("_n"))).alias("classified"),
    )
    return every_file(visits, totals, files)


def match_status(matched: Column, unc: Column) -> Column:
    """'unmatched', 'unclassified' (unc 1), 'classified' (unc 0) or 'partial'."""
    return (
        F.when(~matched, F.lit("unmatched"))
        .when(unc == 1, F.lit("unclassified"))
        .when(unc == 0, F.lit("classified"))
        .otherwise(F.lit("partial"))
    )


def approx_distinct_patients(visits: DataFrame, group: str = "facility_id", rsd: float = 0.01) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of distinct non-NULL patients (sketches merge map-side)."""
    return visits.groupBy(group).agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_est")
    )


def daily_shares(scored: DataFrame, group: str = "facility_id", score: str = "noner") -> DataFrame:
    """Per group and UTC visit day, the mean of ``score`` as a double."""
    return scored.groupBy(group, utc_date(F.col("discharge_at")).alias("day")).agg(
        (F.sum(score) / F.count(F.lit(1))).cast("double").alias("share")
    )


def approx_share_quantiles(
    scored: DataFrame, group: str = "facility_id", accuracy: int = 10_000
) -> DataFrame:
    """Per group, approximate median and 90th percentile of the daily share (rank error ~ 1/accuracy)."""
    q = F.percentile_approx("share", [0.5, 0.9], accuracy)
    return daily_shares(scored, group).groupBy(group).agg(q.alias("_q")).select(
        group, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def frequent_codes(visits: DataFrame, total: int, support: float = 0.01) -> DataFrame:
    """Codes making up at least ``support`` of ``total`` visits with a code, with their counts.

    Counts are exact (grouped with partial aggregation), which is within any
    estimate tolerance; ``total`` is the number of visits with a non-NULL code.
    """
    counts = visits.where(F.col("dx").isNotNull()).groupBy("dx").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(support * total)).select(
        "dx", F.col("n").cast("double").alias("est_visits")
    )


def revisits(scored: DataFrame, hours: int = REVISIT_HOURS) -> DataFrame:
    """Each visit whose patient comes back within ``hours``, paired with that return visit.

    A patient's visits are ordered by (``discharge_at``, ``visit_id``) and a
    visit's return is the next one in that order, kept when it is at most
    ``hours`` later.  Visits without a patient are skipped.  Columns: the
    patient, both visits (id, facility, discharge time), ``hours_to_return``
    and the nine scores of each as ``first_<score>`` and ``return_<score>``.

    The next visit is found with ``lead`` over windows keyed by patient and a
    time bucket ``hours`` wide, so one patient with very many visits still
    spreads over many tasks.  A return is in the same bucket or the next one,
    so every visit is also sent, as a copy, to the bucket before its own; the
    copies sort after that bucket's own visits, and the last own visit's
    ``lead`` is then the first visit of the next bucket.  That is one shuffle
    of twice the rows, with no join and no pairing beyond one neighbour.
    """
    span = hours * MICROS_PER_HOUR
    fields = ["visit_id", "facility_id", "discharge_at", *SCORES]
    bucket = F.floor(F.unix_micros(F.col("discharge_at")) / F.lit(span))
    copies = scored.where(F.col("patient_id").isNotNull()).select(
        "patient_id", *fields, F.explode(F.array(F.lit(0), F.lit(1))).alias("_copy")
    )
    placed = copies.withColumn("_bucket", bucket - F.col("_copy"))
    visit = F.struct(F.col("discharge_at").alias("at"), *[F.col(c) for c in fields if c != "discharge_at"])
    w = Window.partitionBy("patient_id", "_bucket").orderBy("discharge_at", "visit_id")
    with_next = placed.withColumn("_return", F.lead(visit, 1).over(w)).where(F.col("_copy") == 0)
    gap = F.unix_micros(F.col("_return.at")) - F.unix_micros(F.col("discharge_at"))
    within = with_next.where(F.col("_return").isNotNull() & (gap <= F.lit(span)))
    return within.select(
        "patient_id",
        "visit_id",
        "facility_id",
        "discharge_at",
        F.col("_return.visit_id").alias("return_visit_id"),
        F.col("_return.facility_id").alias("return_facility_id"),
        F.col("_return.at").alias("return_discharge_at"),
        (gap / F.lit(MICROS_PER_HOUR)).cast("double").alias("hours_to_return"),
        *[F.col(c).alias(f"first_{c}") for c in SCORES],
        *[F.col(f"_return.{c}").alias(f"return_{c}") for c in SCORES],
    )
