"""Split and bounded samples of labelled rows, the same at every run and layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def sample_by_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label`` (all, where there are fewer).

    A row is taken if the hash of its ``key`` falls under its label's share,
    so that no label's rows have to meet in one task.
    """
    sizes = rows.groupBy(label).count().collect()
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r[0], most / r[1])]) if sizes else None
    if share is None:
        return rows
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / (1 << 30)
    return rows.where(draw < share[F.col(label)])
