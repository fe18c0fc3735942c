"""Reports over the latest, scored version of each visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.functions import columns as C
from edscoring.operators import scoring, summaries
from edscoring.operators.checks import assert_primary_key
from edscoring.plans import common
from edscoring.schema import SCORE_DELTA, SCORES
from edscoring.sources.score_files import parse_score_lines


def latest_scored(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE, prefix: str = "",
                  matched_col: str | None = None, visits: DataFrame | None = None) -> DataFrame:
    """Latest visit versions scored against one key-checked score file."""
    scores, rows = common.checked_score_file(spark, root, file_name)
    if visits is None:
        visits = scoring.latest_visits(common.visits(spark, root))
    return scoring.score_visits(visits, scores, prefix=prefix, matched_col=matched_col, scores_rows=rows)


def facility_class_totals(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    return summaries.class_totals(latest_scored(spark, root, file_name), ["facility_id"])


def payer_class_totals(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    scored = latest_scored(spark, root, file_name)
    return summaries.class_totals(scored, [C.payer_group(F.col("payer")).alias("payer")])


def age_band_class_totals(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    scored = latest_scored(spark, root, file_name)
    return summaries.class_totals(scored, [C.age_band(F.col("age")).alias("age_band")])


def disposition_class_totals(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    return summaries.class_totals(latest_scored(spark, root, file_name), ["disposition"])


def code_family_class_totals(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    scored = latest_scored(spark, root, file_name)
    return summaries.class_totals(scored, [C.code_family(F.col("dx")).alias("family")])


def facility_month_class_shares(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    scored = latest_scored(spark, root, file_name)
    return summaries.class_shares(scored, ["facility_id", C.utc_month(F.col("discharge_at")).alias("month")])


def facility_payer_month_class_totals(
    spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE
) -> DataFrame:
    """Class totals by facility, payer group and UTC month in one pass, for dashboard cubes."""
    scored = latest_scored(spark, root, file_name)
    keys = ["facility_id", C.payer_group(F.col("payer")).alias("payer"), C.utc_month(F.col("discharge_at")).alias("month")]
    return summaries.class_totals(scored, keys)


def score_visits_secondary_dx(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    """Per latest visit, how many of its secondary codes the score file lists and classifies."""
    scores, rows = common.checked_score_file(spark, root, file_name)
    latest = scoring.latest_visits(common.visits(spark, root))
    return scoring.secondary_code_counts(latest, scores, scores_rows=rows)


def patient_revisit_within_72h(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    """Latest visits whose patient returns within 72 hours, with the scores of both visits."""
    return summaries.revisits(latest_scored(spark, root, file_name), 72)


def facility_month_unmatched_share(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    """Per facility and UTC month, latest visits whose code the file does not list or leaves unclassified."""
    scored = latest_scored(spark, root, file_name, matched_col="matched")
    keys = ["facility_id", C.utc_month(F.col("discharge_at")).alias("month")]
    return summaries.unmatched_shares(scored, keys, "matched")


def top_nonemergent_codes_by_facility(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    return summaries.top_codes(latest_scored(spark, root, file_name), "facility_id", "noner")


def frequent_patients(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    return summaries.frequent_patients(latest_scored(spark, root, file_name))


def rolling_7day_nonemergent_share(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    return summaries.rolling_share(latest_scored(spark, root, file_name), "facility_id", 7, "noner")


def approx_daily_share_quantiles(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    return summaries.approx_share_quantiles(latest_scored(spark, root, file_name), "facility_id")


def approx_distinct_patients_by_facility(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_distinct_patients(common.visits(spark, root), "facility_id")


def approx_frequent_codes(spark: SparkSession, root: str) -> DataFrame:
    visits = common.visits(spark, root)
    total = visits.where(F.col("dx").isNotNull()).count()
    return summaries.frequent_codes(visits, total)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return summaries.late_arrivals(common.visits(spark, root), "facility_id")


def visit_version_mismatches(spark: SparkSession, root: str) -> DataFrame:
    visits = common.visits(spark, root)
    return summaries.version_mismatches(visits, C.expected_dx_version(F.col("discharge_at")))


def revision_impact_on_visits(
    spark: SparkSession, root: str, old_file: str = common.ICD10_FILE, new_file: str = common.ICD10_PATCH_FILE
) -> DataFrame:
    """Per facility, the change of each class total when the same visits switch score file."""
    latest = scoring.latest_visits(common.visits(spark, root))
    one = latest_scored(spark, root, old_file, prefix="f1_", visits=latest)
    both = latest_scored(spark, root, new_file, prefix="f2_", visits=one)
    deltas = [
        (F.sum(f"f2_{c}") - F.sum(f"f1_{c}")).cast(SCORE_DELTA).alias(f"delta_{c}") for c in SCORES
    ]
    return both.groupBy("facility_id").agg(F.count(F.lit(1)).alias("visits"), *deltas)


def visit_status_transitions(
    spark: SparkSession, root: str, old_file: str = common.ICD10_FILE, new_file: str = common.ICD10_PATCH_FILE
) -> DataFrame:
    """How latest visits move between unmatched, unclassified, partial and classified."""
    latest = scoring.latest_visits(common.visits(spark, root)).select("visit_id", "dx")
    one = latest_scored(spark, root, old_file, prefix="f1_", matched_col="f1_matched", visits=latest)
    both = latest_scored(spark, root, new_file, prefix="f2_", matched_col="f2_matched", visits=one)
    status = both.select(
        summaries.match_status(F.col("f1_matched"), F.col("f1_unc")).alias("status_f1"),
        summaries.match_status(F.col("f2_matched"), F.col("f2_unc")).alias("status_f2"),
    )
    return status.groupBy("status_f1", "status_f2").agg(F.count(F.lit(1)).alias("visits"))


def all_score_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Every staged score file parsed and key-checked per file, and the distinct file names."""
    lines = common.score_files(spark, root)
    parsed = parse_score_lines(lines)
    assert_primary_key(parsed, ["file_name", "dx"], what="score files")
    return parsed, lines.where("file_name is not null").select("file_name").distinct()


def class_totals_by_revision(spark: SparkSession, root: str) -> DataFrame:
    parsed, files = all_score_files(spark, root)
    latest = scoring.latest_visits(common.visits(spark, root))
    return summaries.class_totals_by_file(latest, parsed, files)


def revision_coverage(spark: SparkSession, root: str) -> DataFrame:
    parsed, files = all_score_files(spark, root)
    latest = scoring.latest_visits(common.visits(spark, root))
    return summaries.coverage_by_file(latest, parsed, files)


def score_visits_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Each latest visit scored against every score file, one row per (visit, file)."""
    parsed, files = all_score_files(spark, root)
    latest = scoring.latest_visits(common.visits(spark, root)).select("visit_id", "dx")
    names = files.agg(F.collect_set("file_name")).scalar()
    fanned = latest.withColumn("_files", names).select("*", F.explode("_files").alias("file_name")).drop("_files")
    scored = scoring.score_visits(
        fanned, parsed, extra_keys={"file_name": F.col("file_name")}
    )
    return scored.select("visit_id", "file_name", *SCORES)


def facility_code_version_drift(spark: SparkSession, root: str) -> DataFrame:
    """Share of each facility's monthly visits still coded in ICD-9 after the ICD-10 start.

    Counts the version as sent, so that feeds which never switched stand out.
    """
    latest = scoring.latest_visits(
        common.visits(spark, root).select("visit_id", "received_at", "facility_id", "discharge_at", "dx_version")
    )
    icd10 = latest.where(C.expected_dx_version(F.col("discharge_at")) == 10)
    counts = icd10.groupBy("facility_id", C.utc_month(F.col("discharge_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.coalesce(F.col("dx_version") == 9, F.lit(False))).alias("icd9_visits")
    )
    return counts.withColumn("icd9_share", F.col("icd9_visits") / F.col("visits"))
