"""Scoring semantics: exact matching, per-column defaults, no deduplication."""

from decimal import Decimal

import pytest
from helpers import as_dicts, score_row, score_set, visits

from edscoring.functions.columns import normalize_dx
from edscoring.operators.checks import KeyConflictError, assert_primary_key, check_primary_key
from edscoring.operators.scoring import latest_visits, quarantine_unscorable, score_visits, unmatched_code_counts
from pyspark.sql import functions as F


def test_matching_is_exact(spark):
    scores = score_set(spark, [score_row("0010", "E1")])
    out = as_dicts(score_visits(visits(spark, ["0010", "001.0", "10", "00100", None]), scores))
    assert out[0]["noner"] == Decimal("0.4") and out[0]["unc"] == 0
    for row in out[1:]:
        assert row["unc"] == 1 and row["noner"] == 0 and row["edcnnpa"] == 0


def test_defaults_apply_per_column(spark):
    scores = score_set(spark, [score_row("A1", noner="0.5", unc=None)])
    (row,) = as_dicts(score_visits(visits(spark, ["A1"]), scores))
    assert row["noner"] == Decimal("0.5") and row["unc"] == 1


def test_repeated_code_repeats_visit_and_is_reported(spark):
    scores = score_set(spark, [score_row("X", "E1"), score_row("X", "E2")])
    assert score_visits(visits(spark, ["X"]), scores).count() == 2
    assert [tuple(r) for r in check_primary_key(scores).collect()] == [("X", 2)]
    with pytest.raises(KeyConflictError):
        assert_primary_key(scores)


def test_scores_are_returned_as_given(spark):
    scores = score_set(spark, [score_row("EI", "EI")])
    (row,) = as_dicts(score_visits(visits(spark, ["EI"]), scores))
    total = sum(row[c] for c in ["edcnnpa", "edcnpa", "epct", "noner", "alcohol", "drug", "injury", "psych"])
    assert total == 2


def test_unique_key_keeps_row_count(spark):
    scores = score_set(spark, [score_row(c, "E1") for c in ["A", "B", "C"]])
    v = visits(spark, ["A", "A", "B", "Z", None, ""])
    assert score_visits(v, scores).count() == 6


def test_score_name_clash_needs_prefix(spark):
    scores = score_set(spark, [score_row("A", "E1")])
    v = visits(spark, ["A"]).withColumn("unc", F.lit(1))
    with pytest.raises(ValueError):
        score_visits(v, scores)
    assert "s_unc" in score_visits(v, scores, prefix="s_").columns


def test_normalize_removes_periods_only(spark):
    v = visits(spark, ["786.50", " 78650", "a.b.c", None])
    got = [
        r["n"] for r in v.orderBy("visit_id").select(normalize_dx(F.col("dx")).alias("n")).collect()
    ]
    assert got == ["78650", " 78650", "abc", None]


def test_latest_version_wins(spark):
    rows = [(1, "2016-01-01 00:00:00", "A"), (1, "2016-01-03 00:00:00", "B"), (1, "2016-01-02 00:00:00", "C"),
            (2, "2016-01-01 00:00:00", "D"), (2, "2016-01-01 00:00:00", "D")]
    df = spark.createDataFrame(rows, "visit_id bigint, received_at string, dx string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    got = {r["visit_id"]: r["dx"] for r in latest_visits(df).collect()}
    assert got == {1: "B", 2: "D"}
    assert latest_visits(df).count() == 2


def test_quarantine_reasons_and_unmatched_counts(spark):
    scores = score_set(spark, [score_row("A", "E1"), score_row("A", "E2")])
    v = visits(spark, ["A", "", None, "a", "B", "B"])
    reasons = {(r["dx"], r["reason"]) for r in quarantine_unscorable(v, scores).collect()}
    assert reasons == {("", "missing"), (None, "missing"), ("a", "not_in_set"), ("B", "not_in_set")}
    assert quarantine_unscorable(v, scores).count() == 5
    counts = {r["dx"]: r["visits"] for r in unmatched_code_counts(v, scores).collect()}
    assert counts == {"": 1, None: 1, "a": 1, "B": 2}
