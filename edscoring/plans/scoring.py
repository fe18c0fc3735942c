"""Jobs that score discharge records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.functions.columns import normalize_dx
from edscoring.operators import scoring
from edscoring.operators.checks import assert_primary_key
from edscoring.plans import builds, common
from edscoring.session import run_folder
from edscoring.sources.score_files import load_scores
from edscoring.sources.sinks import materialize_table, publish_view


def score_visits(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    """Score every discharge record against one score file, store the result and expose it.

    The file is parsed with the fixed layout and header check and refused if
    a code is NULL or repeated.  The scored rows are written as a table and
    published as the view ``scored_visits``.
    """
    scores, rows = common.checked_score_file(spark, root, file_name)
    scored = scoring.score_visits(common.visits(spark, root), scores, scores_rows=rows)
    table = materialize_table(scored, "scored_visits", run_folder(spark, "scored_visits"))
    return publish_view(table, "scored_visits")


def score_visits_with_revision(
    spark: SparkSession, root: str, revision: str = "icd10_2017", table: str = "visits_with_revision"
) -> DataFrame:
    """Score every discharge record with a stored revision or a CSV file, and keep the result as ``table``.

    ``revision`` names a stored score set or is the path of a headed CSV
    file.  Periods are removed from the visits' codes first.
    """
    if revision in builds.REVISIONS:
        scores = builds.select_score_set(spark, root, revision)
    elif "/" in revision or revision.endswith(".csv"):
        scores = load_scores(spark, revision)
    else:
        raise ValueError(f"{revision} is neither a stored revision nor a CSV file")
    rows = assert_primary_key(scores, "dx", what=revision)
    visits = common.visits(spark, root).withColumn("dx", normalize_dx(F.col("dx")))
    scored = scoring.score_visits(visits, scores, scores_rows=rows)
    return materialize_table(scored, table, run_folder(spark, table))


def score_visits_normalized(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    """Score visits after removing periods from their codes (``786.50`` matches ``78650``)."""
    scores, rows = common.checked_score_file(spark, root, file_name)
    visits = common.visits(spark, root).withColumn("dx", normalize_dx(F.col("dx")))
    return scoring.score_visits(visits, scores, scores_rows=rows)


def scored_by_version(
    spark: SparkSession,
    root: str,
    visits: DataFrame,
    icd9_file: str = common.ICD9_FILE,
    icd10_file: str = common.ICD10_FILE,
) -> DataFrame:
    """Score each of ``visits`` against the ICD-9 or ICD-10 file named by its stated code version.

    Both files go into one lookup keyed by (file, code); a visit with any
    other version is scored against nothing and gets the defaults.
    """
    s9, n9 = common.checked_score_file(spark, root, icd9_file)
    s10, n10 = common.checked_score_file(spark, root, icd10_file)
    both = s9.withColumn("file", F.lit(icd9_file)).unionByName(s10.withColumn("file", F.lit(icd10_file)))
    version = F.col("dx_version")
    chosen = F.when(version == 9, F.lit(icd9_file)).when(version == 10, F.lit(icd10_file))
    scored = scoring.score_visits(
        visits.withColumn("score_file", chosen), both, scores_rows=n9 + n10, extra_keys={"file": F.col("score_file")}
    )
    return scored.select(*[c for c in scored.columns if c != "score_file"], "score_file")


def score_visits_by_version(
    spark: SparkSession,
    root: str,
    icd9_file: str = common.ICD9_FILE,
    icd10_file: str = common.ICD10_FILE,
) -> DataFrame:
    """Score every discharge record against the file of its stated code version."""
    return scored_by_version(spark, root, common.visits(spark, root), icd9_file, icd10_file)


def dedupe_visits(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each visit."""
    return scoring.latest_visits(common.visits(spark, root))


def quarantine_unscorable_visits(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    """Visits with a missing code or one the score file does not list, stored in their own table."""
    scores = common.named_score_file(spark, root, file_name)
    bad = scoring.quarantine_unscorable(common.visits(spark, root), scores)
    return materialize_table(bad, "quarantined_visits", run_folder(spark, "quarantined_visits"))


def unmatched_code_counts(spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE) -> DataFrame:
    """Visits per raw code that the score file does not list."""
    scores = common.named_score_file(spark, root, file_name)
    return scoring.unmatched_code_counts(common.visits(spark, root), scores)
