"""The size-checked lookup join gives the same rows whichever strategy it picks."""

from collections import Counter

import pytest
from helpers import score_row, score_set

from edscoring.operators.joins import MAX_BROADCAST_ROWS_CONF
from edscoring.operators.scoring import score_visits


@pytest.fixture
def small_bound(spark):
    yield lambda: spark.conf.set(MAX_BROADCAST_ROWS_CONF, "0")
    spark.conf.unset(MAX_BROADCAST_ROWS_CONF)


def test_score_set_above_the_bound_is_not_broadcast(spark, small_bound):
    # One code holds half the rows; NULL codes, unknown codes and exact copies are mixed in.
    rows = [(i, "HOT") for i in range(60)] + [(100 + i, f"C{i % 7}") for i in range(40)]
    rows += [(200 + i, None) for i in range(10)] + [(300, "NOPE"), (301, "C1"), (301, "C1")]
    visits = spark.createDataFrame(rows, "visit_id bigint, dx string")
    scores = score_set(spark, [score_row("HOT", "E1"), score_row("C1", "E2"), score_row("C2", "U")])
    small = score_visits(visits, scores)
    small_bound()
    large = score_visits(visits, scores)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (small, large)]
    assert ["strategy=broadcast" in p for p in plans] == [True, False]
    assert Counter(map(tuple, small.collect())) == Counter(map(tuple, large.collect()))
