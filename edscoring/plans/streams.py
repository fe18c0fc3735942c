"""Jobs that keep visit tables current: ingest, upsert and the streaming queries.

Each job keeps its table and checkpoint in ``target``, by default a folder
that the input and the score file determine, so that a later run continues
where the last one ended.  It returns what its sink holds once all arrived
input has been processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from edscoring.operators.scoring import complete_scores, score_visits
from edscoring.operators.upsert import MONTH, read_months, upsert
from edscoring.plans import common
from edscoring.session import lasting_folder
from edscoring.sources import visits as visit_files
from edscoring.sources.tables import table_path
from edscoring.streaming import visit_stream as vs

VISITS = "ed_visits"


def arriving_visits(spark: SparkSession, root: str) -> DataFrame:
    """The visits table as a stream of arriving files."""
    path = table_path(root, VISITS)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return vs.visit_stream(spark, folder, name)
    return vs.visit_stream(spark, path)


def ingest_visits(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the visit files into a visits table with the declared schema; a rerun adds nothing."""
    table = target or lasting_folder(spark, "visits_table", root)
    visit_files.ingest_visits(spark, table_path(root, VISITS), table)
    return visit_files.read_ingested(spark, table)


def upsert_scored_visits(
    spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE, target: str | None = None
) -> DataFrame:
    """Merge the scored visits into a table keyed by visit, latest version winning."""
    scores, rows = common.checked_score_file(spark, root, file_name)
    table = target or lasting_folder(spark, "scored_visits_latest", root, file_name)
    return upsert(table, common.visits(spark, root), lambda visits: complete_scores(visits, scores, rows))


def stream_score_visits(
    spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE, target: str | None = None
) -> DataFrame:
    """Score visits as they arrive, appending to a checkpointed Parquet sink."""
    scores, rows = common.checked_score_file(spark, root, file_name)
    folder = target or lasting_folder(spark, "stream_scored_visits", root, file_name)
    vs.stream_scores(arriving_visits(spark, root), scores, f"{folder}/sink", f"{folder}/checkpoint", rows)
    return spark.read.parquet(f"{folder}/sink")


def stream_upsert_scored_visits(
    spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE, target: str | None = None
) -> DataFrame:
    """Keep the latest scored version of each visit current from the visit stream."""
    scores, rows = common.checked_score_file(spark, root, file_name)
    folder = target or lasting_folder(spark, "stream_scored_latest", root, file_name)
    visits = arriving_visits(spark, root)
    vs.stream_upserts(visits, scores, f"{folder}/table", f"{folder}/checkpoint", rows)
    schema = score_visits(visits, scores, scores_rows=rows).schema
    return read_months(spark, f"{folder}/table", schema).drop(MONTH)


def stream_daily_class_totals(
    spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE, target: str | None = None
) -> DataFrame:
    """Running daily class totals per facility, corrected as later versions arrive."""
    scores, rows = common.checked_score_file(spark, root, file_name)
    folder = target or lasting_folder(spark, "stream_daily_totals", root, file_name)
    visits = arriving_visits(spark, root)
    vs.stream_daily_totals(visits, scores, f"{folder}/latest", f"{folder}/totals", f"{folder}/checkpoint", rows)
    schema = vs.daily_totals(score_visits(visits, scores, scores_rows=rows)).schema
    return read_months(spark, f"{folder}/totals", schema).drop(MONTH)


def stream_unmatched_code_counts(
    spark: SparkSession, root: str, file_name: str = common.DEFAULT_FILE, target: str | None = None
) -> DataFrame:
    """Running visits per code the score file does not list."""
    scores, _ = common.checked_score_file(spark, root, file_name)
    folder = target or lasting_folder(spark, "stream_unmatched", root, file_name)
    vs.stream_unmatched_counts(arriving_visits(spark, root), scores, f"{folder}/counts", f"{folder}/checkpoint")
    return vs.read_counts(spark, f"{folder}/counts")
