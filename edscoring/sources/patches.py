"""Sparse score sets from the published patch tables.

Patches list only categorized codes.  The ICD-9 patch numbers its ED weights
``xed1``..``xed4`` in the opposite order to the score-set columns; the ICD-10
patch already uses the score-set names.  Both get NULL names and ``unc = 0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edscoring.functions.columns import score_lit
from edscoring.schema import FLAGS, SCORE

WEIGHT_NUMBERS = {"edcnnpa": "xed4", "edcnpa": "xed3", "epct": "xed2", "noner": "xed1"}
"""Score-set ED weight column and the numbered weight that feeds it."""


def _names():
    return [F.lit(None).cast("string").alias("dxname"), F.lit(None).cast("string").alias("dxshort")]


def standardize_icd9_patch(patch: DataFrame) -> DataFrame:
    """ICD-9 patch to the 12-column layout, renaming the numbered weights."""
    return patch.select(
        F.col("dx").cast("string").alias("dx"),
        *_names(),
        *[F.col(src).cast(SCORE).alias(dst) for dst, src in WEIGHT_NUMBERS.items()],
        *[F.col(c).cast(SCORE).alias(c) for c in FLAGS],
        score_lit(0).alias("unc"),
    )


def standardize_icd10_patch(patch: DataFrame) -> DataFrame:
    """ICD-10 patch to the 12-column layout."""
    return patch.select(
        F.col("dx").cast("string").alias("dx"),
        *_names(),
        *[F.col(c).cast(SCORE).alias(c) for c in WEIGHT_NUMBERS],
        *[F.col(c).cast(SCORE).alias(c) for c in FLAGS],
        score_lit(0).alias("unc"),
    )
