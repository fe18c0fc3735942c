"""Approximate reports stay within their stated error against exact Spark results; plans stay JVM-side."""

import datetime as dt
import math
import os
import random
from decimal import Decimal

from helpers import score_row, score_set
from pyspark.sql import functions as F

from edscoring.operators.scoring import secondary_code_counts
from edscoring.operators.summaries import daily_shares, revisits
from edscoring.plans import reports, scoring
from edscoring.schema import SCORE_SET_SCHEMA, SCORES
from edscoring.sources.visits import read_visits


def test_distinct_patients_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = {r["facility_id"]: r["patients_est"] for r in reports.approx_distinct_patients_by_facility(spark, root).collect()}
    exact = read_visits(spark, root).groupBy("facility_id").agg(F.countDistinct("patient_id").alias("n"))
    for r in exact.collect():
        assert abs(est[r["facility_id"]] - r["n"]) <= 0.05 * r["n"]


def test_share_quantiles_are_observed_values_near_the_exact_rank(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["facility_id"]: (r["p50"], r["p90"]) for r in reports.approx_daily_share_quantiles(spark, root).collect()}
    per_facility = {}
    for r in daily_shares(reports.latest_scored(spark, root)).collect():
        per_facility.setdefault(r["facility_id"], []).append(r["share"])
    for fac, shares in per_facility.items():
        shares.sort()
        n = len(shares)
        for q, value in zip((0.5, 0.9), got[fac]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(shares) if s == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_frequent_codes_threshold(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["dx"]: r["est_visits"] for r in reports.approx_frequent_codes(spark, root).collect()}
    v = read_visits(spark, root).where(F.col("dx").isNotNull())
    n = v.count()
    for r in v.groupBy("dx").count().collect():
        if r["count"] >= 0.01 * n:
            assert abs(got[r["dx"]] - r["count"]) <= 0.0001 * n
        if r["count"] < 0.009 * n:
            assert r["dx"] not in got


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_broadcasts_the_score_set_and_runs_no_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_text(scoring.score_visits_normalized(spark, root))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_visit_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_text(reports.late_arrival_report(spark, root))
    assert "ReadSchema: struct<facility_id:int,discharge_at:timestamp,received_at:timestamp>" in plan


def _scored_rows(spark, rows):
    """rows: (patient_id, visit_id, facility_id, discharge_at); every score is the visit id's last digit / 10."""
    score_type = SCORE_SET_SCHEMA["unc"].dataType.simpleString()
    schema = "patient_id bigint, visit_id bigint, facility_id int, discharge_at timestamp, " + ", ".join(
        f"{c} {score_type}" for c in SCORES
    )
    full = [r + tuple(Decimal(r[1] % 10) / 10 for _ in SCORES) for r in rows]
    return spark.createDataFrame(full, schema)


def test_revisits_match_a_brute_force_scan(spark):
    rng = random.Random(7)
    start = dt.datetime(2016, 1, 1)
    rows = []
    vid = 0
    for patient in [None, 1, 2, 3, 4, 5]:
        t = start
        for _ in range(40):
            vid += 1
            # Gaps from 0 (same instant) to well past the window, plus exact 72 h steps.
            step = rng.choice([0, 1, 71, 72, 73, 200, 3 * 72 + 5]) * 3600 + rng.choice([0, 0, 1, -1])
            t = t + dt.timedelta(seconds=max(step, 0))
            rows.append((patient, vid, patient and patient % 3, t))
    rng.shuffle(rows)
    got = {
        r["visit_id"]: (r["return_visit_id"], r["hours_to_return"])
        for r in revisits(_scored_rows(spark, rows), 72).collect()
    }
    want = {}
    by_patient = {}
    for p, v, _, t in rows:
        if p is not None:
            by_patient.setdefault(p, []).append((t, v))
    for visits in by_patient.values():
        visits.sort()
        for (t, v), (t2, v2) in zip(visits, visits[1:]):
            if (t2 - t).total_seconds() <= 72 * 3600:
                want[v] = (v2, (t2 - t).total_seconds() / 3600)
    assert got == want


def test_revisits_carry_both_visits_scores(spark):
    t = dt.datetime(2016, 3, 1, 12)
    rows = [(9, 11, 1, t), (9, 23, 2, t + dt.timedelta(hours=5)), (9, 35, 1, t + dt.timedelta(hours=100))]
    out = revisits(_scored_rows(spark, rows), 72).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["visit_id"], r["return_visit_id"], r["return_facility_id"]) == (11, 23, 2)
    assert r["first_noner"] == Decimal("0.1") and r["return_noner"] == Decimal("0.3")


def test_secondary_code_counts(spark):
    scores = score_set(spark, [score_row("78650", "E1"), score_row("V700", "U"), score_row("X1", "E1", unc=None)])
    visits = spark.createDataFrame(
        [
            (1, 10, ["786.50", "V700", "ZZZ", None]),
            (2, 10, None),
            (3, 11, []),
            (4, 11, ["78650", "78650", "X1", ""]),
        ],
        "visit_id bigint, facility_id int, other_dx array<string>",
    )
    got = {
        r["visit_id"]: (r["secondary_codes"], r["secondary_listed"], r["secondary_classified"])
        for r in secondary_code_counts(visits, scores).collect()
    }
    assert got == {1: (3, 2, 1), 2: (0, 0, 0), 3: (0, 0, 0), 4: (4, 3, 2)}
