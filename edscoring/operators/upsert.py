"""Keeping a table of the latest version of each visit.

Resends and corrections arrive as new rows for a known ``visit_id``; the
table keeps, per visit, the row with the greatest ``received_at``.  Applying
the same rows again, in any split or order, yields the same table.

The table is a Parquet folder partitioned by UTC discharge month.  A merge
finds the months it touches with a scan of ids alone, then reads and
overwrites only those.  Whole visits are moved once, to the task that writes
their month; which versions a visit has in other months is settled from ids
and times before.  A merge that was stopped half-way is mended by running it
again.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from edscoring.functions.columns import utc_month
from edscoring.session import run_folder

MONTH = "discharge_month"

VISITS_PER_FILE = 500_000
"""A month with more visits is written by several tasks, each to a file of its own."""


def read_months(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows stored in ``table`` with their month; none if nothing has been stored yet."""
    layout = T.StructType([*schema.fields, T.StructField(MONTH, T.DateType())])
    try:
        return spark.read.schema(layout).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], layout)


def in_months(months: list[date | None]) -> Column:
    """True for rows of ``months``; visits without a discharge time are in month None."""
    dated = F.col(MONTH).isin([m for m in months if m is not None])
    return F.coalesce(dated, F.lit(False)) | F.col(MONTH).isNull() if None in months else dated


def _months_of(df: DataFrame) -> set[date | None]:
    return {r[0] for r in df.select(MONTH).distinct().collect()}


def _superseded(versions: DataFrame) -> DataFrame:
    """The months in which a visit has only versions older than its latest, which lies in another month.

    One row per visit and such month, with the arrival of the latest version.
    """
    newest = Window.partitionBy("visit_id").orderBy(F.col("received_at").desc(), F.col(MONTH).desc())
    latest = versions.select(
        "visit_id",
        MONTH,
        F.first("received_at").over(newest).alias("received_at"),
        F.first(MONTH).over(newest).alias("_latest_month"),
    )
    return latest.where(~F.col(MONTH).eqNullSafe(F.col("_latest_month"))).drop("_latest_month").distinct()


def merge_visits(
    table: str, batch: DataFrame, complete: Callable[[DataFrame], DataFrame] | None = None
) -> tuple[DataFrame, list[date | None]]:
    """The new rows of every month of ``table`` that ``batch`` touches, and the months left without rows.

    ``complete`` adds the columns that the table has beyond those of
    ``batch``, and fills them where they are NULL.  It runs after the visits
    have been moved, so that these columns needn't be.  The batch is read
    several times; nothing in ``table`` changes until :func:`replace_months`.
    """
    spark = batch.sparkSession
    incoming = batch.withColumn(MONTH, utc_month(F.col("discharge_at")))
    stored = read_months(spark, table, (complete(batch) if complete else batch).schema)
    if batch.isEmpty():
        return stored.where(F.lit(False)), []
    known, touched = set(), incoming
    if not stored.isEmpty():
        known = _months_of(stored.join(incoming.select("visit_id"), "visit_id", "left_semi"))
        kept = stored.where(in_months(list(known | _months_of(incoming))))
        touched = kept.unionByName(incoming, allowMissingColumns=True)

    folder, counted = run_folder(spark, "superseded_visits"), Observation()
    versions = touched.select("visit_id", "received_at", MONTH)
    # The busiest month is counted as its ids pass by; the count is exact for up to 7,500 months.
    busiest_month = F.expr(f"approx_top_k({MONTH}, 1)").alias("busiest")
    _superseded(versions.observe(counted, busiest_month)).write.parquet(folder)
    superseded = spark.read.schema(versions.schema).parquet(folder)
    emptied = known & _months_of(superseded)
    if emptied:
        old = superseded.select(F.col("visit_id").alias("_id"), F.col(MONTH).alias("_month"))
        gone = (F.col("visit_id") == F.col("_id")) & F.col(MONTH).eqNullSafe(F.col("_month"))
        emptied -= _months_of(touched.where(in_months(list(emptied))).join(old, gone, "left_anti"))

    busiest = counted.get["busiest"][0]["count"]
    part = F.pmod(F.hash("visit_id"), F.lit(1 + busiest // VISITS_PER_FILE))
    marked = touched.withColumn("_superseded", F.lit(False)).unionByName(
        superseded.withColumn("_superseded", F.lit(True)), allowMissingColumns=True
    )
    newest = Window.partitionBy(MONTH, "_part", "visit_id").orderBy(F.col("received_at").desc(), F.col("_superseded").desc())
    merged = (
        marked.withColumn("_part", part)
        .repartition(MONTH, "_part")
        .withColumn("_rn", F.row_number().over(newest))
        .where((F.col("_rn") == 1) & ~F.col("_superseded"))
        .drop("_rn", "_part", "_superseded")
    )
    return (complete(merged) if complete else merged), list(emptied)


def replace_months(rows: DataFrame, emptied: list[date | None], table: str) -> None:
    """Overwrite the months of ``table`` that ``rows`` holds, and clear the ``emptied`` ones."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(table)
    )
    nothing = rows.sparkSession.createDataFrame([], rows.drop(MONTH).schema)
    for month in emptied:
        nothing.write.mode("overwrite").parquet(f"{table}/{MONTH}={month or '__HIVE_DEFAULT_PARTITION__'}")


def upsert(table: str, batch: DataFrame, complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge ``batch`` into the folder ``table`` and return the table, one row per visit.

    ``complete`` is explained at :func:`merge_visits`.
    """
    rows, emptied = merge_visits(table, batch, complete)
    replace_months(rows, emptied, table)
    return read_months(batch.sparkSession, table, rows.drop(MONTH).schema).drop(MONTH)
