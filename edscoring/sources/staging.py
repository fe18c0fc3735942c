"""Score sets from spreadsheet rows staged as JSON objects.

Each staged row holds one JSON object whose top-level keys are the
spreadsheet's column headers.  Each revision names its columns differently
(spaces, commas, slashes, underscores, truncation); the key maps below are
the published headers, in score-set column order.  Scores are parsed as
decimals, so a bare JSON number keeps all its digits; a missing key or JSON
null gives NULL, and a score that is neither a number nor numeric text fails
the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edscoring.schema import SCORE, SCORE_SET_COLUMNS, SCORES

# Spreadsheet headers of the ICD-9 2009 revision (sheet 4), in the order
# dx, dxname, dxshort, edcnnpa, edcnpa, epct, noner, alcohol, drug, injury, psych, unc.
ICD9_2009_KEYS = [
    "Discharge DX",
    "Dx Name",
    "Dx Short Name",
    "ED Care Needed, not Preventable/Avoidable",
    "ED Care Needed, Preventable/Avoidable",
    "Emergent, PC Treatable",
    "Non-Emergent",
    "Alcohol",
    "Drug",
    "Injury",
    "Psych",
    "Unclassified",
]

# Headers of the ICD-9 2015 revision (sheet 3), same column order.  This sheet
# also carries the new-code marker "post2009", which the score set leaves out.
ICD9_2015_KEYS = [
    "discharge_dx",
    "Dx_Name",
    "Dx_Short_Name",
    "ED_Care_Needed__not_Preventable_",
    "ED_Care_Needed__Preventable_Avoi",
    "Emergent__PC_Treatable",
    "Non_Emergent",
    "Alcohol",
    "Drug",
    "Injury",
    "Psych",
    "Unclassified",
]

# Headers of the ICD-10 2015 revision (sheet 5), same column order.
ICD10_2015_KEYS = [
    "icd10cm",
    "desc_long",
    "desc_short",
    "ED_Care_Needed__not_Preventable_",
    "ED_Care_Needed__Preventable_Avoi",
    "Emergent__PC_Treatable",
    "Non_Emergent",
    "Alcohol",
    "Drug",
    "Injury",
    "Psych",
    "Unclassified",
]

ICD9_2009_SHEET = 4
ICD9_2015_SHEET = 3
ICD10_2015_SHEET = 5

SHEETS = {
    ICD9_2009_SHEET: ICD9_2009_KEYS,
    ICD9_2015_SHEET: ICD9_2015_KEYS,
    ICD10_2015_SHEET: ICD10_2015_KEYS,
}

NEW_CODE_MARKER = "post2009"

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
"""Text that reads as a decimal number."""


def parsed(keys: Sequence[str], kind: T.DataType) -> Column:
    """The values of ``keys`` in the JSON text ``data``, all read as ``kind``; malformed text fails the job."""
    return F.from_json("data", T.StructType([T.StructField(k, kind) for k in keys]), {"mode": "FAILFAST"})


def is_decimal(text: Column) -> Column:
    """True for the text of a decimal number: what builds accept as a score and validation lets pass."""
    return text.rlike(DECIMAL_TEXT)


def extract_sheet(staged: DataFrame, sheet_id: int, keys: Sequence[str]) -> DataFrame:
    """Map one staged sheet to the 12-column score-set layout using ``keys``.

    ``keys`` names the JSON key of each score-set column, in column order.
    """
    if len(keys) != len(SCORE_SET_COLUMNS):
        raise ValueError("a key map names all 12 score-set columns")
    key_of = dict(zip(SCORE_SET_COLUMNS, keys))
    rows = staged.where(F.col("id") == F.lit(sheet_id)).select(
        parsed(keys, T.StringType()).alias("text"), parsed([key_of[c] for c in SCORES], SCORE).alias("exact")
    )
    cols = []
    for col, key in key_of.items():
        value = F.col("text").getField(key)
        if col in SCORES:
            refused = F.raise_error(F.concat(F.lit(f"{key} is not a decimal score: "), value))
            value = F.when(~is_decimal(value), refused).otherwise(F.col("exact").getField(key))
        cols.append(value.alias(col))
    return rows.select(*cols)


def extract_icd9_2009(staged: DataFrame, sheet_id: int = ICD9_2009_SHEET) -> DataFrame:
    return extract_sheet(staged, sheet_id, ICD9_2009_KEYS)


def extract_icd9_2015(staged: DataFrame, sheet_id: int = ICD9_2015_SHEET) -> DataFrame:
    return extract_sheet(staged, sheet_id, ICD9_2015_KEYS)


def extract_icd10_2015(staged: DataFrame, sheet_id: int = ICD10_2015_SHEET) -> DataFrame:
    return extract_sheet(staged, sheet_id, ICD10_2015_KEYS)


def invalid_staged_rows(staged: DataFrame, sheets: dict[int, Sequence[str]] = SHEETS) -> DataFrame:
    """Staged rows of the known sheets whose score fields are missing, null or not numeric.

    Returns ``id``, ``row_no`` and ``bad_keys``: the expected score keys of that
    sheet that failed, in the sheet's column order.
    """
    parts = []
    for sheet_id, keys in sheets.items():
        score_keys = [k for col, k in zip(SCORE_SET_COLUMNS, keys) if col in SCORES]
        rows = staged.where(F.col("id") == F.lit(sheet_id)).select(
            "id", "row_no", parsed(score_keys, T.StringType()).alias("text")
        )
        good = [F.coalesce(is_decimal(F.col("text").getField(k)), F.lit(False)) for k in score_keys]
        bad = F.array_compact(F.array(*[F.when(~ok, F.lit(k)) for ok, k in zip(good, score_keys)]))
        parts.append(rows.select("id", "row_no", bad.alias("bad_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.size("bad_keys") > 0)


def new_code_markers(staged: DataFrame, sheet_id: int = ICD9_2015_SHEET) -> DataFrame:
    """Codes of the ICD-9 2015 sheet with their numeric new-code marker (NULL if absent)."""
    dx = ICD9_2015_KEYS[0]
    rows = staged.where(F.col("id") == F.lit(sheet_id)).select(
        parsed([dx, NEW_CODE_MARKER], T.StringType()).alias("text")
    )
    return rows.select(
        F.col("text").getField(dx).alias("dx"),
        F.col("text").getField(NEW_CODE_MARKER).try_cast("decimal(38,18)").alias("marker"),
    )
