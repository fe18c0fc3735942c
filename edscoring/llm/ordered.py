"""Documents dealt into buckets that follow each other by id."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_DOCUMENTS = 20_000
#: Place of a null id, before all others.
NULL_PLACE = -(1 << 63)


def in_buckets(docs: DataFrame) -> DataFrame:
    """Add ``place`` (the id, with nulls first) and ``bucket`` (a number that grows with it).

    The bounds are quantiles of the ids alone, so that a step that shuffles
    whole documents by bucket reads and moves them once.
    """
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(NULL_PLACE))).withColumn(
        "order", F.col("place").cast("double")
    )
    number = max(4 * docs.sparkSession.sparkContext.defaultParallelism, docs.count() // BUCKET_DOCUMENTS)
    cuts = docs.select("order").approxQuantile("order", [k / number for k in range(1, number)], 0.2 / number)
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol="order", outputCol="bucket").transform(docs).drop("order")
