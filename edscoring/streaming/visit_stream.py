"""Structured Streaming jobs over arriving discharge records.

Visits arrive as Parquet files in a landing folder; the score set is a
static lookup, so scoring is a stream-static join that needs no state.
Every query keeps its progress in a checkpoint under the shared folder, so
a restart after a stop neither loses nor repeats input:

* scored rows are appended to a Parquet sink (exactly once through the file
  sink's commit log);
* the latest-version table and the daily totals overwrite the discharge
  months that a micro-batch touches, so a replayed batch changes nothing;
* unmatched-code counts are a streaming aggregation whose state lives in the
  checkpoint.

No record is dropped for lateness: nothing here uses a watermark, and a
correction moves its visit between days, as both days are counted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import AnalysisException

from edscoring.functions.columns import utc_date
from edscoring.operators.joins import lookup_join
from edscoring.operators.scoring import complete_scores, listed_codes, score_visits
from edscoring.operators.summaries import class_totals
from edscoring.operators.upsert import MONTH, merge_visits, replace_months, upsert
from edscoring.schema import VISITS_SCHEMA


def visit_stream(
    spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Discharge records arriving as Parquet files in ``folder`` (optionally only files matching a glob)."""
    reader = spark.readStream.schema(VISITS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter) -> None:
    """Process everything that has arrived, in as many micro-batches as needed, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_scores(stream: DataFrame, scores: DataFrame, sink: str, checkpoint: str, scores_rows: int | None = None) -> None:
    """Append every arriving visit, scored, to the Parquet folder ``sink``."""
    scored = score_visits(stream, scores, scores_rows=scores_rows)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    run_available(writer)


def stream_upserts(stream: DataFrame, scores: DataFrame, table: str, checkpoint: str,
                   scores_rows: int | None = None) -> None:
    """Keep the folder ``table`` at the latest scored version of each visit as batches arrive."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(table, batch, lambda visits: complete_scores(visits, scores, scores_rows))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    run_available(writer)


def daily_totals(scored: DataFrame, *keys: str) -> DataFrame:
    """Class totals per facility and UTC day, and per ``keys``."""
    return class_totals(scored.withColumn("day", utc_date(F.col("discharge_at"))), ["facility_id", "day", *keys])


def stream_daily_totals(stream: DataFrame, scores: DataFrame, latest: str, totals: str, checkpoint: str,
                        scores_rows: int | None = None) -> None:
    """Daily class totals per facility over the latest version of each visit, kept current.

    Each batch counts the months it touches anew.  Their totals are stored
    before the visits themselves: should the batch stop in between, its replay
    still finds the old versions and touches the same months.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows, emptied = merge_visits(latest, batch, lambda visits: complete_scores(visits, scores, scores_rows))
        replace_months(daily_totals(rows, MONTH).hint("rebalance", F.col(MONTH)), emptied, totals)
        replace_months(rows, emptied, latest)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    run_available(writer)


def stream_unmatched_counts(stream: DataFrame, scores: DataFrame, counts: str, checkpoint: str) -> None:
    """Running visits per code that the score set does not list (NULL code included)."""
    keyed = stream.withColumn("_score_dx", F.col("dx"))
    joined = lookup_join(keyed, listed_codes(scores), ["_score_dx"], "left")
    unmatched = joined.where(F.col("_listed").isNull()).groupBy("dx").agg(F.count(F.lit(1)).alias("visits"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts)

    writer = (
        unmatched.writeStream.outputMode("complete").foreachBatch(apply).option("checkpointLocation", checkpoint)
    )
    run_available(writer)


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The stored counts per unlisted code; none before the first batch."""
    try:
        return spark.read.schema("dx string, visits bigint").parquet(counts)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], "dx string, visits bigint")
