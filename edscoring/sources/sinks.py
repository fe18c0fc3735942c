"""Sinks: tables, views, the score-set collection and CSV export.

Tables are written as Parquet under a new explicit path, checked, and only
then registered in the catalog, so a failed write or key check leaves the
previous table in place.  Writes go through Spark's commit protocol: a lost executor only
retries its task and readers never see a half-written folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from edscoring.operators.checks import assert_primary_key
from edscoring.schema import SCORE, SCORE_SET_COLUMNS, SCORE_SET_SCHEMA, SCORES
from edscoring.sources.score_files import CSV_READ_OPTIONS, TEXT_LAYOUT, typed_scores


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(
    df: DataFrame,
    name: str,
    path: str,
    key: str | Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a new folder ``path`` and make catalog table ``name`` point at it.

    With ``key`` the primary-key check runs on the written files, before the
    table is registered: ``df`` is computed once, and if the check fails the
    folder is left unregistered and an existing table ``name`` is unchanged.
    A table of the same columns is moved to the new files in one step.
    Returns a read of this run's own files, which later runs leave alone.
    """
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if key is not None:
        assert_primary_key(spark.read.parquet(path), key, what=f"table {name}")
    written = spark.read.schema(df.schema).parquet(path)
    if "." not in name:  # a temporary view of that name must not stand in for the table
        name = f"{spark.catalog.currentDatabase()}.{name}"
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    elif partition_by or spark.table(name).dtypes != df.dtypes:
        spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    return written


def plain_decimal(c: str):
    """Decimal as text without exponent or trailing zeros (``0.40000`` -> ``0.4``)."""
    text = F.format_number(c, SCORE.scale)
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(trimmed).alias(c)


CSV_WRITE_OPTIONS = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def export_scores(scores: DataFrame, path: str) -> str:
    """Write ``scores`` as one headed RFC-4180 CSV file in folder ``path``, ascending by ``dx``.

    A score set is bounded (at most tens of thousands of codes), so a single
    writer task is the point: the file is the published artifact.  Returns
    the folder.
    """
    text = scores.select("dx", "dxname", "dxshort", *[plain_decimal(c) for c in SCORES])
    (
        text.repartition(1)
        .sortWithinPartitions("dx")
        .write.mode("errorifexists")
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )
    return path


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported score file back, with ``line_no`` (2 for the first data line).

    The file is read whole by one task (multi-line records are allowed), so
    the record order is the file order.
    """
    raw = (
        spark.read.schema(TEXT_LAYOUT)
        .options(**CSV_READ_OPTIONS)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    numbered = raw.select(
        (F.monotonically_increasing_id() + F.lit(2)).alias("line_no"), *SCORE_SET_COLUMNS
    )
    return typed_scores(numbered)


COLLECTION_SCHEMA = T.StructType(
    list(SCORE_SET_SCHEMA.fields) + [T.StructField("score_set", T.StringType())]
)


class MissingScoreSetError(LookupError):
    """A collection doesn't hold the revision asked for."""


def store_score_sets(sets: Mapping[str, DataFrame], root: str) -> None:
    """Key-check all ``sets``, then store each under its name in the collection at ``root``.

    If any check fails nothing is written.  Revisions of other names stay
    as they are (dynamic partition overwrite).
    """
    for name, scores in sets.items():
        assert_primary_key(scores, "dx", what=f"score set {name}")
    named = [scores.select(*SCORE_SET_COLUMNS, F.lit(name).alias("score_set")) for name, scores in sets.items()]
    (
        reduce(DataFrame.unionByName, named)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("score_set")
        .parquet(root)
    )


def select_score_set(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One revision of the stored collection; partition pruning reads only its folder.

    Fails with :class:`MissingScoreSetError` if it isn't there, as an empty
    set would pass for one in which every code is unclassified.
    """
    try:
        stored = spark.read.schema(COLLECTION_SCHEMA).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingScoreSetError(f"there is no collection in {root}") from error
    chosen = stored.where(F.col("score_set") == F.lit(name)).select(*SCORE_SET_COLUMNS)
    if chosen.isEmpty():
        raise MissingScoreSetError(f"the collection in {root} has no revision {name}")
    return chosen
