"""Jobs that expose the building blocks of the builds and audits over the input tables.

Each returns the intermediate result of one step, which is what a
maintainer inspects when a build or an audit looks wrong: the category
flags per prefix, the rule targets per code, the aligned revision pairs, or
a single family of audit counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.functions.columns import normalize_dx as normalized
from edscoring.operators import audit, checks, rules, scoring
from edscoring.plans import builds, common
from edscoring.session import run_folder
from edscoring.sources.score_files import load_scores as read_score_csv
from edscoring.sources.score_files import parse_score_lines
from edscoring.sources.sinks import export_scores, materialize_table, publish_view, read_exported
from edscoring.sources.tables import read_table

ICD10_PAIR = (builds.icd10_2015_set, builds.icd10_2017_set)
"""Revision pair the counter-family jobs audit: dense ICD-10 2015 against the sparse 2017 patch."""


def special_flags(spark: SparkSession, root: str) -> DataFrame:
    """Four 0/1 category flags per special prefix."""
    return rules.special_flags(read_table(spark, root, "special_prefixes"))


def _recoded(spark: SparkSession, root: str) -> DataFrame:
    codes = builds.catalog(spark, root, builds.OLD_CATALOG).select("dx", "label")
    return rules.apply_recode(codes, read_table(spark, root, "recode_rules"))


def apply_recode(spark: SparkSession, root: str) -> DataFrame:
    """Catalog codes with the target of every matching rule (NULL target without a rule)."""
    return _recoded(spark, root).select("dx", "target")


def attach_weights(spark: SparkSession, root: str) -> DataFrame:
    """Rule targets with their ED weights; ``weighted`` tells whether a weights row matched."""
    weighted = rules.attach_weights(_recoded(spark, root), read_table(spark, root, "ed_weights"))
    return weighted.select(
        "dx", "target", "xed1", "xed2", "xed3", "xed4", F.col("_weighted").isNotNull().alias("weighted")
    )


def attach_special_flags(spark: SparkSession, root: str) -> DataFrame:
    """Rule targets with the flags of every category prefix that starts them."""
    flags = rules.special_flags(read_table(spark, root, "special_prefixes"))
    out = rules.attach_special_flags(_recoded(spark, root), flags)
    return out.select("dx", "target", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in rules.FLAGS])


def align_revisions(spark: SparkSession, root: str) -> DataFrame:
    """ICD-9 2009 and 2015 rows paired by code, NULL on the side that lacks it."""
    return audit.align_revisions(builds.icd9_2009_set(spark, root), builds.icd9_2015_set(spark, root))


def count_score_sets(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the six revisions as built."""
    return checks.count_score_sets({name: build(spark, root) for name, build in builds.REVISIONS.items()})


def _counters(spark: SparkSession, root: str, layout: list[str], gate: str = "lenient") -> DataFrame:
    old, new = (build(spark, root) for build in ICD10_PAIR)
    return audit.audit_report(old, new, layout, gate).select(*layout)


def audit_membership(spark: SparkSession, root: str) -> DataFrame:
    return _counters(spark, root, ["deleted", "added"])


def audit_added(spark: SparkSession, root: str) -> DataFrame:
    return _counters(
        spark,
        root,
        ["added_uncategorized", "added_mapped", "added_mapped_injury", "added_mapped_psych", "added_mapped_ermap"],
    )


def audit_deleted(spark: SparkSession, root: str) -> DataFrame:
    return _counters(spark, root, ["deleted_unclassified", "deleted_classified"])


def audit_transitions(spark: SparkSession, root: str) -> DataFrame:
    return _counters(spark, root, ["cat2uncat", "uncat2cat"])


def audit_fractional(spark: SparkSession, root: str) -> DataFrame:
    return _counters(spark, root, ["fractional_unc", "fractional_unclassified"])


def audit_ed_changes(spark: SparkSession, root: str) -> DataFrame:
    return _counters(spark, root, ["ed_score_change"])


def audit_removed_ed(spark: SparkSession, root: str) -> DataFrame:
    return _counters(spark, root, ["remove_er_scoring"])


def audit_special_changes(spark: SparkSession, root: str) -> DataFrame:
    return _counters(spark, root, ["special_score_change"])


def score_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed scores of the sparse ICD-10 2017 revision."""
    scores = builds.icd10_2017_set(spark, root)
    return scores.agg(*audit.score_totals(scores))


def normalize_dx(spark: SparkSession, root: str) -> DataFrame:
    """Every visit with periods removed from its code."""
    return common.visits(spark, root).withColumn("dx", normalized(F.col("dx")))


def load_scores(spark: SparkSession, root: str) -> DataFrame:
    """The ICD-9 2015 revision exported as a CSV file and loaded back through the CSV reader."""
    folder = export_scores(builds.icd9_2015_set(spark, root), run_folder(spark, "icd9_2015_csv"))
    return read_score_csv(spark, folder)


def extract_icd9_2009(spark: SparkSession, root: str) -> DataFrame:
    """Staged sheet 4 mapped to the 12-column layout, before any key check."""
    return builds.icd9_2009_set(spark, root)


def extract_icd9_2015(spark: SparkSession, root: str) -> DataFrame:
    """Staged sheet 3 mapped to the 12-column layout, before any key check."""
    return builds.icd9_2015_set(spark, root)


def extract_icd10_2015(spark: SparkSession, root: str) -> DataFrame:
    """Staged sheet 5 mapped to the 12-column layout, before any key check."""
    return builds.icd10_2015_set(spark, root)


def standardize_icd9_patch(spark: SparkSession, root: str) -> DataFrame:
    """The ICD-9 patch with its numbered weights renamed, names NULL and ``unc`` 0."""
    return builds.icd9_2017_set(spark, root)


def standardize_icd10_patch(spark: SparkSession, root: str) -> DataFrame:
    """The ICD-10 patch in the 12-column layout, names NULL and ``unc`` 0."""
    return builds.icd10_2017_set(spark, root)


def build_score_set(spark: SparkSession, root: str) -> DataFrame:
    """The rule expansion over the newer catalog, unchecked: overlapping rules show as repeated codes."""
    return builds.icd9_2000_set(spark, root, builds.NEW_CATALOG)


def conform_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every published score file's rows typed and ordered, with the file name; a NULL code fails."""
    parsed = parse_score_lines(common.score_files(spark, root))
    return scoring.conform_scores(parsed, keep=["file_name"])


def changed_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes behind the strict ICD-9 2000 to 2009 audit counters, one flag per kind of change."""
    return audit.changed_codes(builds.icd9_2000_set(spark, root), builds.icd9_2009_set(spark, root), "strict")


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated (revision, code) keys across all six revisions as built."""
    union = None
    for name, build in builds.REVISIONS.items():
        part = build(spark, root).withColumn("score_set", F.lit(name))
        union = part if union is None else union.unionByName(part)
    return checks.check_primary_key(union, ["score_set", "dx"])


def export_scores_csv(spark: SparkSession, root: str) -> DataFrame:
    """The sparse ICD-9 2017 set written as one headed CSV file and read back with line numbers."""
    folder = export_scores(builds.icd9_2017_set(spark, root), run_folder(spark, "icd9_2017_csv"))
    return read_exported(spark, folder)


def materialize_score_table(spark: SparkSession, root: str) -> DataFrame:
    """The ICD-9 2015 set key-checked and stored as a catalog table, read back from the table."""
    name = "icd9_2015_checked"
    return materialize_table(builds.icd9_2015_set(spark, root), name, run_folder(spark, name), key="dx")


def publish_scored_view(spark: SparkSession, root: str) -> DataFrame:
    """Visits scored against the ICD-10 2015 file, exposed as a view and queried through SQL."""
    scores, rows = common.checked_score_file(spark, root, common.ICD10_FILE)
    scored = scoring.score_visits(common.visits(spark, root), scores, scores_rows=rows)
    publish_view(scored, "scored_visits_view")
    return spark.sql(
        "SELECT facility_id, count(*) AS visits, sum(noner) AS noner, sum(unc) AS unc "
        "FROM scored_visits_view GROUP BY facility_id"
    )
