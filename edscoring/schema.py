"""Column layouts and types shared by every job.

A score set is one row per diagnosis code with three text columns and nine
scores.  Scores are exact decimals with 20 fractional digits: published
weights carry up to 20 decimals (thirds such as 0.33333333333333333333), and
a narrower type would silently round them, while a wider one would lose
scale when four weights are added.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCORE = T.DecimalType(22, 20)
"""Type of one score: 2 integer digits and 20 decimals."""

SCORE_SUM = T.DecimalType(32, 20)
"""Type Spark gives ``sum`` over SCORE; totals are reported in it."""

SCORE_DELTA = T.DecimalType(33, 20)
"""Type of the difference of two SCORE_SUM totals."""

ED_WEIGHTS = ["edcnnpa", "edcnpa", "epct", "noner"]
"""ED care needed not preventable, ED care needed preventable, emergent
primary-care treatable, non-emergent."""

FLAGS = ["alcohol", "drug", "injury", "psych"]
"""Special categories."""

SCORES = ED_WEIGHTS + FLAGS + ["unc"]
"""The nine scores in score-set column order; ``unc`` is the unclassified share."""

NAMES = ["dx", "dxname", "dxshort"]

SCORE_SET_COLUMNS = NAMES + SCORES

SCORE_SET_SCHEMA = T.StructType(
    [T.StructField("dx", T.StringType(), False)]
    + [T.StructField(c, T.StringType()) for c in ("dxname", "dxshort")]
    + [T.StructField(c, SCORE) for c in SCORES]
)

SCORE_FILE_HEADER = ",".join(SCORE_SET_COLUMNS)
"""Header line every score file must start with, exactly."""

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.LongType()),
        T.StructField("facility_id", T.IntegerType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("discharge_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("dx", T.StringType()),
        T.StructField("dx_version", T.IntegerType()),
        T.StructField("other_dx", T.ArrayType(T.StringType())),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("payer", T.StringType()),
        T.StructField("disposition", T.StringType()),
    ]
)
"""Declared layout of discharge records."""

VISITS_REQUIRED = ["visit_id", "facility_id", "discharge_at", "received_at"]
"""Visit columns that are never NULL in valid input."""

VISIT_COLUMNS = [f.name for f in VISITS_SCHEMA.fields]
