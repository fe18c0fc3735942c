"""Key checks and row counts for score sets.

A score set must have exactly one row per code: a repeated code would
duplicate every visit that carries it.  The check is a grouping on the key;
:func:`assert_primary_key` runs it as one small job before anything is
published or scored and reports the offending keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edscoring.session import run_folder

SHOWN_KEYS = 20
"""Keys that an error message spells out; all of them are in the table it names."""


class KeyConflictError(ValueError):
    """A table meant to be keyed has NULL or repeated keys."""

    def __init__(self, what: str, offending: list[tuple], total_bad: int, path: str):
        self.offending = offending
        self.total_bad = total_bad
        self.path = path
        shown = ", ".join(repr(k) for k in offending)
        super().__init__(f"{what}: {total_bad} NULL or repeated key(s), all of them in {path}, e.g. {shown}")


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _bad_key(keys: list[str]):
    cond = F.col("rows") > 1
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def check_primary_key(df: DataFrame, key: str | Sequence[str] = "dx") -> DataFrame:
    """Keys of ``df`` that are NULL or occur more than once, with their row counts."""
    keys = _keys(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(_bad_key(keys))


def assert_primary_key(df: DataFrame, key: str | Sequence[str] = "dx", what: str = "score set") -> int:
    """Fail with :class:`KeyConflictError` unless ``key`` is non-NULL and unique; return the row count."""
    keys = _keys(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    stats = counts.agg(
        F.sum("rows").alias("rows"),
        F.count(F.when(_bad_key(keys), 1)).alias("bad"),
    ).first()
    rows = int(stats["rows"] or 0)
    if stats["bad"]:
        path = run_folder(df.sparkSession, "key_conflicts")
        counts.where(_bad_key(keys)).write.parquet(path)
        sample = df.sparkSession.read.parquet(path).orderBy(*keys).limit(SHOWN_KEYS).collect()
        shown = [tuple(r[k] for k in keys) + (r["rows"],) for r in sample]
        raise KeyConflictError(what, shown, int(stats["bad"]), path)
    return rows


def count_score_sets(sets: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named score set with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("score_set"), "rows")
        for name, df in sets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
