"""Small hand-built inputs for unit tests."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from edscoring.schema import SCORE_SET_SCHEMA, SCORES

PROFILES = {
    "U": {"unc": "1"},
    "E1": {"edcnnpa": "0.1", "edcnpa": "0.2", "epct": "0.3", "noner": "0.4"},
    "E2": {"edcnnpa": "0.4", "edcnpa": "0.3", "epct": "0.2", "noner": "0.1"},
    "LO": {"edcnnpa": "0.1", "edcnpa": "0.2", "epct": "0.3", "noner": "0.40000000004"},
    "HI": {"edcnnpa": "0.1", "edcnpa": "0.2", "epct": "0.3", "noner": "0.40000000005"},
    "EI": {"edcnnpa": "0.1", "edcnpa": "0.2", "epct": "0.3", "noner": "0.4", "injury": "1"},
    "A": {"alcohol": "1"},
    "D": {"drug": "1"},
    "I": {"injury": "1"},
    "F": {"noner": "0.5", "unc": "0.5"},
}
"""Score profiles; scores not listed are 0."""


def score_row(dx, profile=None, **override):
    values = {c: Decimal("0") for c in SCORES}
    for k, v in (PROFILES[profile] if profile else {}).items():
        values[k] = Decimal(v)
    for k, v in override.items():
        values[k] = None if v is None else Decimal(str(v))
    return (dx, f"name {dx}", f"short {dx}", *[values[c] for c in SCORES])


NULLABLE_SCORE_SET = T.StructType([T.StructField(f.name, f.dataType, True) for f in SCORE_SET_SCHEMA.fields])


def score_set(spark, rows):
    return spark.createDataFrame(rows, NULLABLE_SCORE_SET)


def visits(spark, codes):
    rows = [(i, code) for i, code in enumerate(codes)]
    return spark.createDataFrame(rows, "visit_id bigint, dx string")


def as_dicts(df, order="visit_id"):
    return [r.asDict() for r in df.orderBy(order).collect()]


def dec(x):
    return Decimal(str(x))


def empty_like(df):
    return df.where(F.lit(False))
