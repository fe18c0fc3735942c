"""Jobs that build, check, store and export score-set revisions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.operators import checks, rules
from edscoring.plans import common
from edscoring.schema import SCORE_SET_COLUMNS, SCORES
from edscoring.session import lasting_folder, run_folder
from edscoring.sources import patches, staging
from edscoring.sources.score_files import parse_score_lines
from edscoring.sources.sinks import (
    MissingScoreSetError,
    export_scores,
    materialize_table,
    read_exported,
    select_score_set as read_score_set,
    store_score_sets,
)
from edscoring.sources.tables import read_table

OLD_CATALOG = "icd9_v23"
NEW_CATALOG = "icd9_v32"


def catalog(spark: SparkSession, root: str, version: str) -> DataFrame:
    return read_table(spark, root, "code_catalog").where(F.col("catalog") == F.lit(version))


def icd9_2000_set(spark: SparkSession, root: str, version: str = OLD_CATALOG) -> DataFrame:
    """The dense ICD-9 2000 set derived from the rule tables over catalog ``version``."""
    return rules.build_score_set(
        catalog(spark, root, version),
        read_table(spark, root, "recode_rules"),
        read_table(spark, root, "ed_weights"),
        read_table(spark, root, "special_prefixes"),
    )


def staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_sheets")


def icd9_2009_set(spark: SparkSession, root: str) -> DataFrame:
    return staging.extract_icd9_2009(staged(spark, root))


def icd9_2015_set(spark: SparkSession, root: str) -> DataFrame:
    return staging.extract_icd9_2015(staged(spark, root))


def icd10_2015_set(spark: SparkSession, root: str) -> DataFrame:
    return staging.extract_icd10_2015(staged(spark, root))


def icd9_2017_set(spark: SparkSession, root: str) -> DataFrame:
    return patches.standardize_icd9_patch(read_table(spark, root, "patch_icd9"))


def icd10_2017_set(spark: SparkSession, root: str) -> DataFrame:
    return patches.standardize_icd10_patch(read_table(spark, root, "patch_icd10"))


REVISIONS = {
    "icd9_2000": icd9_2000_set,
    "icd9_2009": icd9_2009_set,
    "icd9_2015": icd9_2015_set,
    "icd10_2015": icd10_2015_set,
    "icd9_2017": icd9_2017_set,
    "icd10_2017": icd10_2017_set,
}
"""The six published revisions and how each is built."""


def publish_build(df: DataFrame, spark: SparkSession, name: str, export_to: str | None = None) -> DataFrame:
    """Key-check a built set, replace table ``name`` with it and export it as CSV.

    The export goes to the new folder ``export_to``, by default one under the shared folder.
    """
    table = materialize_table(df, name, run_folder(spark, name), key="dx")
    export_scores(table, export_to or run_folder(spark, f"{name}_csv"))
    return table


def build_icd9_2000_from_rules(
    spark: SparkSession, root: str, version: str = OLD_CATALOG, export_to: str | None = None
) -> DataFrame:
    """Build, key-check, store and export the dense ICD-9 2000 set from the rule tables."""
    return publish_build(icd9_2000_set(spark, root, version), spark, "icd9_2000", export_to)


def build_key_conflicts(spark: SparkSession, root: str, version: str = NEW_CATALOG) -> DataFrame:
    """Codes for which the rule expansion over catalog ``version`` gives a NULL or repeated key."""
    return checks.check_primary_key(icd9_2000_set(spark, root, version), "dx")


def build_icd9_2009_from_staging(spark: SparkSession, root: str, export_to: str | None = None) -> DataFrame:
    return publish_build(icd9_2009_set(spark, root), spark, "icd9_2009", export_to)


def build_icd9_2015_from_staging(spark: SparkSession, root: str, export_to: str | None = None) -> DataFrame:
    return publish_build(icd9_2015_set(spark, root), spark, "icd9_2015", export_to)


def build_icd10_2015_from_staging(spark: SparkSession, root: str, export_to: str | None = None) -> DataFrame:
    return publish_build(icd10_2015_set(spark, root), spark, "icd10_2015", export_to)


def build_icd9_2017_from_patch(spark: SparkSession, root: str, export_to: str | None = None) -> DataFrame:
    return publish_build(icd9_2017_set(spark, root), spark, "icd9_2017", export_to)


def build_icd10_2017_from_patch(spark: SparkSession, root: str, export_to: str | None = None) -> DataFrame:
    return publish_build(icd10_2017_set(spark, root), spark, "icd10_2017", export_to)


def write_collection(spark: SparkSession, root: str, folder: str) -> str:
    """Build all six revisions, key-check them, and only then replace those in the collection at ``folder``.

    Each revision is also exported as a headed CSV file.  Exports are never
    overwritten: each run has its own folder under ``<folder>_csv``, named
    for its time so that the newest sorts last.
    """
    store_score_sets({name: build(spark, root) for name, build in REVISIONS.items()}, folder)
    exported = datetime.now(timezone.utc).strftime(f"{folder}_csv/%Y%m%dT%H%M%S.%fZ")
    for name in REVISIONS:
        export_scores(read_score_set(spark, folder, name), f"{exported}/{name}")
    return folder


def publish_score_collection(spark: SparkSession, root: str) -> DataFrame:
    """Store all six revisions as one collection and report each one's stored row count."""
    folder = write_collection(spark, root, lasting_folder(spark, "score_sets", root))
    stored = spark.read.schema(
        "score_set string, dx string"
    ).parquet(folder)
    return stored.groupBy("score_set").agg(F.count(F.lit(1)).alias("rows"))


def select_score_set(spark: SparkSession, root: str, name: str = "icd10_2015") -> DataFrame:
    """One named revision of the stored collection, which is built if it lacks this revision."""
    if name not in REVISIONS:
        raise ValueError(f"there is no revision {name}")
    folder = lasting_folder(spark, "score_sets", root)
    try:
        return read_score_set(spark, folder, name)
    except MissingScoreSetError:
        return read_score_set(spark, write_collection(spark, root, folder), name)


def score_set_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row count and summed scores of each of the six revisions."""
    parts = [build(spark, root).withColumn("score_set", F.lit(name)) for name, build in REVISIONS.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("score_set").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(f"sum_{c}") for c in SCORES]
    )


def export_score_set_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the ICD-10 2015 set as one headed CSV file and read it back."""
    folder = export_scores(icd10_2015_set(spark, root), run_folder(spark, "icd10_2015_csv"))
    return read_exported(spark, folder)


def rule_table_issues(spark: SparkSession, root: str) -> DataFrame:
    return rules.rule_table_issues(
        read_table(spark, root, "recode_rules"),
        read_table(spark, root, "ed_weights"),
        read_table(spark, root, "special_prefixes"),
    )


def validate_staged_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with missing, null or non-numeric scores, written to a quarantine table."""
    bad = staging.invalid_staged_rows(staged(spark, root))
    return materialize_table(bad, "staged_quarantine", run_folder(spark, "staged_quarantine"))


def load_score_csv(spark: SparkSession, root: str, file_name: str = common.ICD9_FILE) -> DataFrame:
    """One published score file in the typed 12-column layout."""
    return common.named_score_file(spark, root, file_name)


def check_score_file_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL and repeated codes of every staged score file."""
    parsed = parse_score_lines(common.score_files(spark, root))
    return checks.check_primary_key(parsed, ["file_name", "dx"])
