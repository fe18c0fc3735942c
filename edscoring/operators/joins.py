"""Joins of a large fact table with a small lookup table, and of codes with prefixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS_CONF = "edscoring.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000
"""About 70,000 rows is the largest published score set and all six together
stay under 200,000.  A lookup row is a code, nine 16-byte decimals and a
marker, roughly 200 bytes as a hashed relation, so the bound keeps a
broadcast near 100 MB on the driver and on every executor."""


def fits_broadcast(small: DataFrame, rows: int | None = None) -> bool:
    """True when ``small`` has at most the configured number of rows."""
    bound = int(small.sparkSession.conf.get(MAX_BROADCAST_ROWS_CONF, str(DEFAULT_MAX_BROADCAST_ROWS)))
    if rows is None:
        rows = small.limit(bound + 1).count()
    return rows <= bound


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    small_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``big`` to the score set ``small`` on ``keys`` (same names on both sides).

    ``small`` is broadcast when its row count is within the bound, so ``big``
    is never shuffled.  Beyond it Spark picks the join, and adaptive execution
    splits the partitions of frequent codes.
    """
    if fits_broadcast(small, small_rows):
        small = F.broadcast(small)
    return big.join(small, list(keys), how)


def prefixes_of(code: Column) -> Column:
    """Array of every prefix of ``code`` from the empty string up to the whole code."""
    return F.transform(
        F.sequence(F.lit(0), F.length(code)), lambda n: F.substring(code, 1, n)
    )


def has_wildcard(pattern: Column) -> Column:
    """True for a pattern containing a SQL LIKE wildcard (``_`` or ``%``)."""
    return F.instr(pattern, "_") + F.instr(pattern, "%") > 0


def prefix_matches(
    codes: DataFrame,
    code_col: str,
    patterns: DataFrame,
    pattern_col: str,
    wildcards: bool = False,
) -> DataFrame:
    """Pairs (code, pattern row) where the pattern is a literal prefix of the code.

    Catalyst cannot hash a ``startswith`` condition, so instead of a nested
    loop over codes x patterns each distinct code is exploded into its
    prefixes and equi-joined to the patterns.  Both sides are per distinct
    code and per pattern, so neither grows with the fact table; Catalyst and
    adaptive execution pick the join strategy from their sizes.  Returns the distinct non-NULL
    codes of ``codes`` (as ``code_col``), the prefix length ``_plen`` and every
    column of ``patterns``; codes without a match are absent.

    With ``wildcards`` a pattern containing ``_`` (any one character) or
    ``%`` (any run) matches as SQL ``LIKE pattern || '%'`` instead.  It is
    joined by its text before the first wildcard and then compared; its
    ``_plen`` is the code's length when the code equals the pattern, else NULL.
    """
    if pattern_col == code_col or code_col in patterns.columns:
        raise ValueError(f"pattern table must not have a column named {code_col!r}")
    exploded = codes.select(code_col).where(F.col(code_col).isNotNull()).distinct().select(
        code_col,
        F.posexplode(prefixes_of(F.col(code_col))).alias("_plen", "_prefix"),
    )
    code, pattern = F.col(code_col), F.col(pattern_col)
    literal = F.regexp_extract(pattern, "^[^_%]*", 0) if wildcards else pattern
    matched = exploded.join(patterns.withColumn("_prefix", literal), "_prefix").drop("_prefix")
    if not wildcards:
        return matched
    liked = matched.where(~has_wildcard(pattern) | F.like(code, F.concat(pattern, F.lit("%"))))
    whole = F.when(code == pattern, F.length(code))
    return liked.withColumn("_plen", F.when(has_wildcard(pattern), whole).otherwise(F.col("_plen")))
