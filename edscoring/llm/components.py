"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edscoring.llm.stored import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``high``, ``low``) the smallest node it can reach.

    Alternates two steps until nothing changes: link the larger neighbours
    of each node to its smallest one, then the node and its smaller
    neighbours.  Each step is a grouped minimum and a join, so a node with
    very many links is spread over tasks; the number of passes grows with
    the logarithm of the graph's diameter.  Returns ``node``, ``component``
    for all nodes but the components' own smallest.  No links: no rows.
    """
    links = stored(
        links.where("high != low")
        .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
        .distinct(),
        "links",
    )
    before = _fingerprint(links)
    while before[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select("low", "high")
        )
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        links = stored(
            larger.join(least, "high")
            .select(
                F.explode(
                    F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))
                ).alias("link")
            )
            .select("link.high", F.col("link.least").alias("low"))
            .where("high != low")
            .distinct(),
            "links",
        )
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
