"""How long texts travel: between jobs as files that all executors share, to Python in small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edscoring.session import run_folder

BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and return a read of it.

    What follows starts from these files, so that a lost executor never
    makes Spark repeat the steps before them.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of at most BATCH_BYTES, unless the session sets its own bound.

    Executor and Python worker both hold a batch, so large batches of long
    texts take memory several times over.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)
