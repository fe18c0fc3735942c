"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edscoring.operators.checks import assert_primary_key
from edscoring.sources.score_files import score_file
from edscoring.sources.tables import read_table
from edscoring.sources.visits import read_visits

ICD9_FILE = "2015_icd9_update.csv"
ICD10_FILE = "2015_icd10_update.csv"
ICD10_PATCH_FILE = "2017_icd10_patch.csv"
DEFAULT_FILE = ICD10_FILE


def visits(spark: SparkSession, root: str) -> DataFrame:
    return read_visits(spark, root)


def score_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_files")


def named_score_file(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """Score file ``file_name`` from the staged lines; a name that no file has is refused."""
    lines = score_files(spark, root)
    if lines.where(F.col("file_name") == F.lit(file_name)).isEmpty():
        raise ValueError(f"there is no score file {file_name}")
    return score_file(lines, file_name)


def checked_score_file(spark: SparkSession, root: str, file_name: str) -> tuple[DataFrame, int]:
    """Score file ``file_name`` and its row count, refused unless its codes are a key."""
    scores = named_score_file(spark, root, file_name)
    rows = assert_primary_key(scores, "dx", what=f"score file {file_name}")
    return scores, rows
