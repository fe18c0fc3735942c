"""Discharge records: reading and ingesting with the declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from edscoring.schema import VISITS_REQUIRED, VISITS_SCHEMA
from edscoring.sources.tables import table_path


def read_visits(spark: SparkSession, root: str, name: str = "ed_visits") -> DataFrame:
    """Read discharge records with the declared schema (no footer inference)."""
    return spark.read.schema(VISITS_SCHEMA).parquet(table_path(root, name))


SCHEMA_READERS = 16
"""Files whose schemas are read at the same time."""


class SchemaMismatchError(ValueError):
    """Input files do not have the declared visit columns and types."""


def check_visit_schema(found: T.StructType) -> None:
    """Fail unless every declared visit column is present with its declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in VISITS_SCHEMA.fields:
        if field.name not in have:
            problems.append(f"missing {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError("; ".join(problems))


SOURCE_COL = "source"
"""Column of the visits table: the file a row came from."""


def _required(df: DataFrame) -> DataFrame:
    """Fail the job on a NULL in a column that valid files always fill."""
    cols = []
    for c in df.columns:
        if c in VISITS_REQUIRED:
            cols.append(
                F.when(F.col(c).isNull(), F.raise_error(F.lit(f"visit file without {c}"))).otherwise(F.col(c)).alias(c)
            )
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def new_files(spark: SparkSession, source: str, table: str) -> list[str]:
    """Files under ``source`` of which the visits table holds no row."""
    found = spark.createDataFrame([(f,) for f in spark.read.parquet(source).inputFiles()], f"{SOURCE_COL} string")
    try:
        stored = spark.read.schema(f"{SOURCE_COL} string").parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return [r[0] for r in found.collect()]
    return [r[0] for r in found.join(stored.distinct(), SOURCE_COL, "left_anti").collect()]


def ingest_visits(spark: SparkSession, source: str, table: str) -> int:
    """Append the files under ``source`` not yet in the visits table at ``table``.

    Each file must carry every declared column with its declared type, or
    nothing is appended.  The rows are stored unchanged next to the name of
    their file, so a rerun over the same files appends nothing.  Returns the
    number of files appended.
    """
    files = new_files(spark, source, table)
    if not files:
        return 0
    paths = [unquote(f) for f in files]
    with ThreadPoolExecutor(SCHEMA_READERS) as pool:
        for schema in pool.map(lambda path: spark.read.parquet(path).schema, paths):
            check_visit_schema(schema)
    rows = spark.read.schema(VISITS_SCHEMA).parquet(*paths)
    origin = F.regexp_replace("_metadata.file_path", "^file:/+", "file:///")
    _required(rows.withColumn(SOURCE_COL, origin)).write.mode("append").parquet(table)
    return len(files)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The visits table without the names of its files."""
    return spark.read.schema(VISITS_SCHEMA).parquet(table)
