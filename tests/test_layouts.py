"""Sheets, patches and small steps on one made-up row each, with every column checked."""

import json
from decimal import Decimal as D

import pytest
from helpers import score_row, score_set

from edscoring.functions.columns import score_lit
from edscoring.operators import audit, checks, scoring
from edscoring.schema import SCORE_SET_COLUMNS
from edscoring.sources import patches, staging
from edscoring.sources.sinks import publish_view

VALUES = ["007", "Long name", "Short", "0.01", "0.02", "0.03", "0.04", "0.05", "0.06", "0.07", "0.08", "0.09"]
ENDS = ["Alcohol", "Drug", "Injury", "Psych", "Unclassified"]
MIDDLE = ["ED_Care_Needed__not_Preventable_", "ED_Care_Needed__Preventable_Avoi", "Emergent__PC_Treatable", "Non_Emergent"]


@pytest.mark.parametrize(
    "extract, sheet, names",
    [(staging.extract_icd9_2015, 3, ["discharge_dx", "Dx_Name", "Dx_Short_Name"]), (staging.extract_icd10_2015, 5, ["icd10cm", "desc_long", "desc_short"])],
)
def test_sheet_columns(spark, extract, sheet, names):
    text = json.dumps(dict(zip(names + MIDDLE + ENDS, VALUES)))
    (row,) = extract(spark.createDataFrame([(sheet, text), (6, "{}")], "id int, data string")).collect()
    assert row.asDict() == dict(zip(SCORE_SET_COLUMNS, VALUES[:3] + [D(v) for v in VALUES[3:]]))


@pytest.mark.parametrize(
    "standardize, weights",
    [(patches.standardize_icd9_patch, ["xed4", "xed3", "xed2", "xed1"]), (patches.standardize_icd10_patch, SCORE_SET_COLUMNS[3:7])],
)
def test_patch_columns(spark, standardize, weights):
    columns = ["dx", *weights, "alcohol", "drug", "injury", "psych"]
    patch = spark.createDataFrame([("007", *VALUES[3:11])], columns)
    (row,) = standardize(patch).collect()
    assert row.asDict() == dict(zip(SCORE_SET_COLUMNS, ["007", None, None, *map(D, VALUES[3:11]), 0]))


def test_conformed_scores_refuse_a_missing_code(spark):
    shuffled = score_set(spark, [score_row("1", "E1")]).withColumn("extra", score_lit(1)).select("extra", *reversed(SCORE_SET_COLUMNS))
    assert scoring.conform_scores(shuffled).columns == SCORE_SET_COLUMNS
    with pytest.raises(Exception, match="NULL dx"):
        scoring.conform_scores(score_set(spark, [score_row("1")]).selectExpr("cast(null as string) dx", "* except (dx)")).collect()


def test_added_codes_with_and_without_their_marker(spark):
    marked = spark.createDataFrame([("old", D(1)), ("a", D(1)), ("b", D(0)), ("c", None)], "dx string, marker decimal(38,18)")
    assert tuple(audit.check_added_marker(score_set(spark, [score_row("old")]), marked).first()) == (3, 1, 2)


def test_row_counts_totals_and_views(spark):
    two, none = score_set(spark, [score_row("1", "E1"), score_row("2", "A", noner=None)]), score_set(spark, [])
    assert {tuple(r) for r in checks.count_score_sets({"two": two, "none": none}).collect()} == {("two", 2), ("none", 0)}
    totals = two.agg(*audit.score_totals(two)).first()
    assert (totals.sum_noner, totals.sum_alcohol, totals.sum_unc) == (D("0.4"), 1, 0)
    publish_view(two, "two_codes")
    assert spark.sql("select sum(noner) from two_codes where dx = '1'").first()[0] == D("0.4")
