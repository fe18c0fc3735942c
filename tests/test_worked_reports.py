"""Reports over a few made-up visits, with results worked out by hand."""

from decimal import Decimal as D

import pytest
from helpers import score_row, score_set
from pyspark.sql import functions as F

from edscoring.functions.columns import expected_dx_version
from edscoring.operators import scoring, summaries

# visit, facility, patient, discharged, received, code, stated version
VISITS = [
    (1, 7, 1, "2016-01-01 10:00", "2016-01-01 12:00", "A", 10),
    (1, 7, 1, "2016-01-01 10:00", "2016-01-03 10:00", "B", 10),  # corrects the code
    (2, 7, 1, "2016-01-07 23:00", "2016-01-08 23:00", "A", 9),  # exactly 24 hours: not late
    (3, 7, 1, "2016-01-08 01:00", "2016-01-08 02:00", "A", None),
    (3, 7, 1, "2016-01-08 01:00", "2016-01-08 02:00", "A", None),  # resent
    (4, 7, 1, "2016-01-08 02:00", "2016-01-08 03:00", None, 10),
    (5, 8, None, "2016-02-01 00:00", "2016-02-01 01:00", "X", 10),  # not in the score set
]
LAYOUT = "visit_id long, facility_id int, patient_id long, discharge_at string, received_at string, dx string, dx_version int"


@pytest.fixture(scope="module")
def visits(spark):
    df = spark.createDataFrame(VISITS, LAYOUT)
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ("discharge_at", "received_at")})


@pytest.fixture(scope="module")
def scores(spark):
    # A: noner 0.4; B: noner 0.1; both fully classified.
    return score_set(spark, [score_row("A", "E1"), score_row("B", "E2"), score_row("C", "U")])


@pytest.fixture(scope="module")
def scored(visits, scores):
    return scoring.score_visits(scoring.latest_visits(visits), scores)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_class_totals_and_shares(scored):
    totals = summaries.class_totals(scored, ["facility_id"])
    assert rows(totals, "facility_id", "visits", "sum_noner", "sum_unc") == [(7, 4, D("0.9"), 1), (8, 1, 0, 1)]
    shares = summaries.class_shares(scored, ["facility_id"])
    assert rows(shares, "facility_id", "share_noner", "share_unc") == [(7, 0.225, 0.25), (8, 0.0, 1.0)]


def test_top_codes(scored):
    top = summaries.top_codes(scored, "facility_id", k=1)
    assert rows(top, "facility_id", "rank", "dx", "visits", "noner_total") == [(7, 1, "A", 2, D("0.8")), (8, 1, "X", 1, 0)]


def test_frequent_patients(scored):
    assert rows(summaries.frequent_patients(scored), "patient_id", "year", "visits") == [(1, 2016, 4)]
    assert rows(summaries.frequent_patients(scored, 5), "patient_id") == []


def test_rolling_share_covers_seven_days(scored):
    rolled = summaries.rolling_share(scored.where("facility_id = 7")).withColumn("day", F.dayofmonth("day"))
    # The 8th no longer counts the visit of the 1st.
    assert rows(rolled, "day", "visits_7d", "noner_7d") == [(1, 1, D("0.1")), (7, 2, D("0.5")), (8, 3, D("0.8"))]


def test_late_arrivals_count_every_row(visits):
    assert rows(summaries.late_arrivals(visits), "facility_id", "rows", "late", "max_delay_hours") == [
        (7, 6, 1, 48.0), (8, 1, 0, 1.0)
    ]


def test_version_mismatches(visits):
    found = summaries.version_mismatches(visits, expected_dx_version(F.col("discharge_at")))
    assert rows(found, "visit_id", "dx_version") == [(2, 9), (3, None), (3, None)]


def file_names(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def test_reports_by_score_file(spark, visits, scores):
    names = file_names(spark, "f", "g", "h")
    latest = scoring.latest_visits(visits)
    both = scores.where("dx = 'A'").withColumn("file_name", F.lit("f")).unionByName(scores.withColumn("file_name", F.lit("g")))
    totals = summaries.class_totals_by_file(latest, both, names)
    assert rows(totals, "file_name", "visits", "sum_noner", "sum_unc") == [
        ("f", 5, D("0.8"), 3), ("g", 5, D("0.9"), 2), ("h", 5, 0, 5)
    ]
    coverage = summaries.coverage_by_file(latest, both, names)
    assert rows(coverage, "file_name", "visits", "matched", "classified") == [("f", 5, 2, 2), ("g", 5, 3, 3), ("h", 5, 0, 0)]


def test_score_files_without_visits_keep_a_row(spark, visits, scores):
    names = file_names(spark, "f")
    none, files = visits.where("visit_id < 0"), scores.withColumn("file_name", F.lit("f"))
    assert rows(summaries.class_totals_by_file(none, files, names), "file_name", "visits", "sum_unc") == [("f", 0, 0)]
    assert rows(summaries.coverage_by_file(none, files, names), "file_name", "visits", "matched") == [("f", 0, 0)]
