"""Monitoring reports over a few made-up visits, with results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from edscoring.operators import episodes, monitoring
from edscoring.schema import SCORE, SCORES


def day(text):
    return dt.date.fromisoformat(text)


def table(spark, rows, layout):
    """Rows whose columns ending in ``_at`` are given as text."""
    df = spark.createDataFrame(rows, layout)
    return df.withColumns({c: F.col(c).cast("timestamp") for c in df.columns if c.endswith("_at")})


def with_scores(df, **given):
    """``df`` with nine scores, 0 unless ``given`` names a column that holds them."""
    return df.withColumns({c: F.col(given[c]).cast(SCORE) if c in given else F.lit(0).cast(SCORE) for c in SCORES})


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


def test_gaps_of_a_week_and_of_a_silent_feed(spark):
    days = [(1, "2016-01-01"), (1, "2016-01-08"), (1, "2016-01-16"), (2, "2016-01-05"), (2, "2016-01-20")]
    found = monitoring.reporting_gaps(table(spark, days, "facility_id int, discharge_at string"))
    assert rows(found) == [  # six empty days after the 1st are no gap, three after the 16th neither
        (1, day("2016-01-09"), day("2016-01-15"), 7),
        (2, day("2016-01-06"), day("2016-01-19"), 14),
    ]
    silent = monitoring.reporting_gaps(table(spark, [*days, (2, "2016-01-24")], "facility_id int, discharge_at string"))
    assert (1, day("2016-01-17"), day("2016-01-24"), 8) in rows(silent)


def test_surges_against_the_days_before(spark):
    visits = [(1, f"2016-01-0{d}", d % 2) for d in range(1, 6)] + [(1, "2016-01-06", 1)] * 3
    scored = with_scores(table(spark, visits, "facility_id int, discharge_at string, drugs int"), drug="drugs")
    found = {r.day.day: r for r in monitoring.category_surges(scored, days=4).collect()}
    assert sorted(found) == [5, 6]  # the baseline of earlier days begins before the first visit
    assert (found[5].total, found[5].baseline_mean) == (1, 0.5)  # 1, 0, 1, 0
    assert found[5].baseline_sd == pytest.approx((4 * 0.25 / 3) ** 0.5)
    assert found[6].excess == pytest.approx(2.5 / (1 / 3) ** 0.5)  # 3 after 0, 1, 0, 1


def test_equal_baselines_have_no_excess(spark):
    visits = [(1, f"2016-01-0{d}", 1) for d in range(1, 5)] + [(2, "2016-01-01", 0), (2, "2016-01-09", 1)]
    scored = with_scores(table(spark, visits, "facility_id int, discharge_at string, drugs int"), drug="drugs")
    found = monitoring.category_surges(scored, days=3)
    columns = ("facility_id", "day", "baseline_mean", "baseline_sd", "excess")
    assert rows(found, *columns) == [(1, day("2016-01-04"), 1.0, 0.0, None), (2, day("2016-01-09"), 0.0, 0.0, None)]


def test_adjusted_ratio(spark):
    visits = [(1, 20, "Aid", "f", 1), (1, 20, " aid", "F ", 0), (2, 30, "aid", "F", 1), (2, None, None, None, 0), (1, 999, None, None, 1)]
    scored = with_scores(spark.createDataFrame(visits, "facility_id int, age int, payer string, sex string, n int"), noner="n")
    found = {r.facility_id: r for r in monitoring.adjusted_ratio(scored).collect()}
    # Three like patients score 2/3 on average, the two unknown ones 1/2.
    assert (found[1].visits, found[1].observed, found[2].visits, found[2].observed) == (3, 2, 2, 1)
    assert found[1].expected == pytest.approx(4 / 3 + 1 / 2) and found[2].expected == pytest.approx(2 / 3 + 1 / 2)
    assert found[1].ratio == pytest.approx(2 / (11 / 6))


def test_expected_visits_from_hidden_late_rows(spark):
    """Of four old visits two came at once, one after 2 days and one after 5."""
    old = [(k, 1, "2016-01-01 08:00", f"2016-01-0{1 + late} 09:00") for k, late in enumerate((0, 0, 2, 5))]
    new = [(9, 1, "2016-01-19 08:00", "2016-01-19 09:00"), (9, 1, "2016-01-19 08:00", "2016-01-20 09:00"), (10, 2, "2016-01-20", "2016-01-20")]
    hidden = [(11, 1, "2016-01-19 10:00", "2016-01-21 00:00")]
    visits = table(spark, old + new + hidden, "visit_id long, facility_id int, discharge_at string, received_at string")
    found = rows(monitoring.expected_final_visits(visits, latest=10))
    assert found == [(1, day("2016-01-19"), 1, 0.5, 2.0), (2, day("2016-01-20"), 1, None, None)]
    later = rows(monitoring.expected_final_visits(visits, day("2016-01-21"), latest=10))
    assert later[0] == (1, day("2016-01-19"), 2, 0.75, 2 / 0.75)


def test_restated_months(spark):
    layout = "visit_id long, facility_id int, discharge_at string, received_at string, n int"
    visits = [
        (1, 1, "2016-01-31", "2016-02-01", 1),
        (1, 1, "2016-01-31", "2016-02-08", 0),  # one day too late for the published figures
        (2, 1, "2016-01-05", "2016-03-01", 1),  # late
        (3, 1, "2016-01-05", "2016-01-06", 1),
        (3, 1, "2016-02-01", "2016-04-06", 1),  # moved to the next month
    ]
    states = monitoring.published_and_current(table(spark, visits, layout), ["facility_id", "discharge_at", "n"])
    found = rows(monitoring.restated_totals(with_scores(states, noner="n")))
    assert found == [(1, day("2016-01-01"), 2, 2, 2, 1, 1, 1), (1, day("2016-02-01"), 0, 1, 0, 1, 0, 0)]


def test_episodes_match_a_scan(spark):
    """One patient returns 300 times; returns after exactly 72 hours still count."""
    start = dt.datetime(2016, 1, 1)
    hours = [0, 72, 144, 217] + [300 + 50 * k for k in range(300)]
    visits = [(k, 1, k % 3, str(start + dt.timedelta(hours=h)), 1) for k, h in enumerate(hours)]
    visits += [(900, None, 1, str(start), 1), (901, None, 1, str(start), 1), (800, 2, 1, str(start), 1), (799, 2, 2, str(start), 1)]
    layout = "visit_id long, patient_id long, facility_id int, discharge_at string, n int"
    found = episodes.care_episodes(with_scores(table(spark, visits, layout), drug="n"))
    columns = ("first_visit_id", "patient_id", "visits", "facilities", "sum_drug")
    assert rows(found, *columns) == sorted(
        [(0, 1, 3, 3, 3), (3, 1, 1, 1, 1), (4, 1, 300, 3, 300), (900, None, 1, 1, 1), (901, None, 1, 1, 1), (799, 2, 2, 2, 2)], key=str
    )


def test_episodes_with_gaps_in_the_data(spark):
    """Unknown facilities aren't counted, visits without a time are in no episode, a microsecond too late is too late."""
    visits = [
        (1, 1, None, "2016-01-01 00:00:00"),
        (2, 1, 5, "2016-01-01 01:00:00"),
        (3, 1, 6, "2016-01-01 02:00:00"),
        (4, 1, 5, "2016-01-04 02:00:00"),
        (5, 1, None, "2016-01-07 02:00:00.000001"),
        (6, 1, 5, None),
        (7, None, 5, None),
    ]
    found = episodes.care_episodes(with_scores(table(spark, visits, "visit_id long, patient_id long, facility_id int, discharge_at string")))
    assert rows(found, "first_visit_id", "visits", "facilities") == [(1, 4, 2), (5, 1, 0)]


def test_ambulance_runs_belong_to_the_first_visit_after_them(spark):
    visits = [(1, 5, 1, "2016-01-01 10:00"), (2, 5, 1, "2016-01-01 20:00"), (3, 5, 2, "2016-01-01 09:00"), (4, None, 1, "2016-01-01 09:00")]
    runs = [
        (1, 5, 1, "2016-01-01 10:00"),
        (2, 5, 1, "2015-12-31 10:00"),
        (3, 5, 1, "2015-12-31 09:59"),
        (4, 5, 1, "2016-01-01 10:01"),
        (5, 5, 1, "2016-01-02 10:01"),
        (6, None, 1, "2016-01-01 08:00"),
    ]
    found = episodes.ambulance_arrivals(
        table(spark, visits, "visit_id long, patient_id long, facility_id int, discharge_at string"),
        table(spark, runs, "run_id long, patient_id long, facility_id int, handover_at string"),
    )
    at = dt.datetime.fromisoformat
    assert rows(found) == [(1, 2, at("2015-12-31 10:00")), (2, 1, at("2016-01-01 10:01"))]
