"""Column expressions used by several jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Calendar values are computed from the instant itself (seconds since the
epoch), which makes them UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from edscoring.schema import SCORE

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

ICD10_START = dt.datetime(2015, 10, 1, tzinfo=dt.timezone.utc)
"""ICD-10 replaced ICD-9 for discharges from this instant on."""


def score_lit(value: int | str) -> Column:
    """A SCORE constant (cast explicitly so defaults do not widen the type)."""
    return F.lit(str(value)).cast(SCORE)


def normalize_dx(dx: Column) -> Column:
    """The code with every period removed; no trimming or case change."""
    return F.translate(dx, ".", "")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)


def expected_dx_version(discharge_at: Column) -> Column:
    """9 for discharges before the ICD-10 start, else 10."""
    start = F.lit(int(ICD10_START.timestamp()))
    return F.when(F.unix_seconds(discharge_at) < start, F.lit(9)).otherwise(F.lit(10))


def age_band(age: Column) -> Column:
    """'0-17', '18-44', '45-64' or '65+'; NULL for a missing, negative or implausible age."""
    return (
        F.when(age.isNull() | (age < 0) | (age > 120), F.lit(None).cast("string"))
        .when(age <= 17, F.lit("0-17"))
        .when(age <= 44, F.lit("18-44"))
        .when(age <= 64, F.lit("45-64"))
        .otherwise(F.lit("65+"))
    )


def payer_group(payer: Column) -> Column:
    """Payer with surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(payer))


def code_family(dx: Column) -> Column:
    """First three characters of a code."""
    return F.substring(dx, 1, 3)


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true; a NULL condition counts as false."""
    return F.sum(F.when(cond, 1).otherwise(0))
