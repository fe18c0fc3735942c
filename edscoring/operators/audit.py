"""Auditing what changed between two revisions of a score set.

Two revisions are aligned by a full outer join on the code
(:func:`align_revisions`); every counter is the number of aligned pairs for
which one predicate of :mod:`edscoring.functions.audit_predicates` holds.
A report is that join plus **one** global aggregation holding all counters
and the new revision's score totals, so Spark computes it in one pass with
partial aggregation.  Counters are sums, so two empty revisions give one
row of NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edscoring.functions import audit_predicates as P
from edscoring.functions.columns import code_family, count_when
from edscoring.schema import SCORE_SET_COLUMNS, SCORES

ICD9_LAYOUT = [
    "deleted",
    "added",
    "added_uncategorized",
    "added_mapped",
    "added_mapped_injury",
    "added_mapped_psych",
    "added_mapped_ermap",
    "cat2uncat",
    "uncat2cat",
    "ed_score_change",
    "remove_er_scoring",
    "special_score_change",
]
"""Counters of the ICD-9 reports, in report order."""

FRACTIONAL_ICD9_LAYOUT = ICD9_LAYOUT[:6] + ["fractional_unc"] + ICD9_LAYOUT[6:]
"""The ICD-9 layout with the count of new fractional unclassified shares."""

ICD10_LAYOUT = (
    ["deleted", "deleted_unclassified", "deleted_classified"]
    + ICD9_LAYOUT[1:7]
    + ["fractional_unclassified"]
    + ICD9_LAYOUT[7:]
)
"""Counters of the ICD-10 report, which also splits deletions and counts old fractions."""

CHANGE_KINDS = [
    "deleted",
    "added",
    "cat2uncat",
    "uncat2cat",
    "ed_score_change",
    "remove_er_scoring",
    "special_score_change",
]


def align_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join of two score sets on ``dx``; columns ``o_*`` and ``w_*``."""
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in SCORE_SET_COLUMNS])
    w = new.select(*[F.col(c).alias(f"w_{c}") for c in SCORE_SET_COLUMNS])
    return o.join(w, o["o_dx"] == w["w_dx"], "full")


def score_totals(df: DataFrame, prefix: str = "") -> list:
    """Aggregate expressions summing each of the nine scores (NULLs ignored)."""
    return [F.sum(F.col(prefix + c)).alias(f"sum_{c}") for c in SCORES]


def audit_report(old: DataFrame, new: DataFrame, layout: Sequence[str], gate: str = "strict") -> DataFrame:
    """One row: each counter of ``layout`` under ``gate``, then the new revision's totals."""
    g = P.GATES[gate]()
    aligned = align_revisions(old, new)
    counters = [count_when(P.PREDICATES[name](g)).alias(name) for name in layout]
    return aligned.agg(*counters, *score_totals(aligned, "w_"))


def audit_icd9_2000_2009(old: DataFrame, new: DataFrame) -> DataFrame:
    return audit_report(old, new, ICD9_LAYOUT, "strict")


def audit_icd9_2009_2015(old: DataFrame, new: DataFrame) -> DataFrame:
    return audit_report(old, new, FRACTIONAL_ICD9_LAYOUT, "strict")


def audit_icd9_2009_2017(old: DataFrame, new: DataFrame) -> DataFrame:
    return audit_report(old, new, ICD9_LAYOUT, "strict")


def audit_icd10_2015_2017(old: DataFrame, new: DataFrame) -> DataFrame:
    return audit_report(old, new, ICD10_LAYOUT, "lenient")


def changed_codes(old: DataFrame, new: DataFrame, gate: str = "strict") -> DataFrame:
    """The codes behind the counters: one row per aligned pair with at least one change.

    Each kind of change is a boolean column (a NULL predicate is false).
    """
    g = P.GATES[gate]()
    aligned = align_revisions(old, new)
    flags = [F.coalesce(P.PREDICATES[k](g), F.lit(False)).alias(k) for k in CHANGE_KINDS]
    marked = aligned.select(F.coalesce(F.col("o_dx"), F.col("w_dx")).alias("dx"), *flags)
    any_change = F.lit(False)
    for k in CHANGE_KINDS:
        any_change = any_change | F.col(k)
    return marked.where(any_change)


def changes_by_family(old: DataFrame, new: DataFrame, gate: str = "strict") -> DataFrame:
    """Per three-character code family: changed codes and how many of each kind of change.

    Built on :func:`changed_codes`, so a family without any change is absent.
    """
    changed = changed_codes(old, new, gate)
    return changed.groupBy(code_family(F.col("dx")).alias("family")).agg(
        F.count(F.lit(1)).alias("changed"), *[F.count(F.when(F.col(k), 1)).alias(k) for k in CHANGE_KINDS]
    )


def catalog_drift(old_catalog: DataFrame, new_catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """Codes added to and removed from a catalog, and removed codes the score set classifies.

    One row: ``added``, ``removed`` and ``removed_coded`` (removed codes with a
    score row whose ``unc`` is not 1).
    """
    old = old_catalog.select(F.col("dx").alias("old_dx")).distinct()
    new = new_catalog.select(F.col("dx").alias("new_dx")).distinct()
    coded = scores.where(F.col("unc") != 1).select(F.col("dx").alias("old_dx"), F.lit(True).alias("_coded")).distinct()
    pairs = old.join(new, old["old_dx"] == new["new_dx"], "full").join(coded, "old_dx", "left")
    removed = F.col("new_dx").isNull()
    return pairs.agg(
        F.count(F.when(F.col("old_dx").isNull(), 1)).alias("added"),
        F.count(F.when(removed, 1)).alias("removed"),
        F.count(F.when(removed & F.col("_coded"), 1)).alias("removed_coded"),
    )


def check_added_marker(old: DataFrame, marked_new: DataFrame, marker: str = "marker") -> DataFrame:
    """Added codes of the new revision, and how many carry the new-code marker ``= 1``."""
    added = marked_new.join(old.select("dx").distinct(), "dx", "left_anti")
    return added.agg(
        F.count(F.lit(1)).alias("added"),
        F.count(F.when(F.col(marker) == 1, 1)).alias("added_marked"),
    ).select(
        "added", "added_marked", (F.col("added") - F.col("added_marked")).alias("added_unmarked")
    )
