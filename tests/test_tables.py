"""Upserts, ingest and streaming: idempotent, order-free and restart-safe."""

import datetime as dt
import os
import re

import pytest
from helpers import score_row, score_set
from pyspark.sql import functions as F

from edscoring.functions.columns import utc_date
from edscoring.operators import upsert as upserts
from edscoring.operators.scoring import complete_scores, latest_visits, unmatched_code_counts
from edscoring.operators.summaries import class_totals
from edscoring.operators.upsert import merge_visits, replace_months, upsert
from edscoring.plans import reports, streams
from edscoring.plans.common import checked_score_file
from edscoring.sources.visits import SchemaMismatchError, ingest_visits, read_ingested, read_visits
from edscoring.streaming import visit_stream as stream_jobs
from edscoring.streaming.visit_stream import read_counts, stream_unmatched_counts, visit_stream


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_any_split_and_order(spark, data_dir, tmp_path):
    v = read_visits(spark, os.path.join(data_dir, "sf0.001"))
    early, late = v.where(F.col("received_at") < "2016-01-01"), v.where(F.col("received_at") >= "2016-01-01")
    table = str(tmp_path / "t")
    upsert(table, late)
    upsert(table, early)
    assert same(upsert(table, late), latest_visits(v))


def test_ingest_rerun_adds_nothing(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001", "ed_visits.parquet")
    table = str(tmp_path / "visits")
    assert ingest_visits(spark, src, table) == 1
    assert ingest_visits(spark, src, table) == 0
    assert same(read_ingested(spark, table), read_visits(spark, os.path.join(data_dir, "sf0.001")))


def test_ingest_rejects_missing_or_retyped_column(spark, data_dir, tmp_path):
    v = read_visits(spark, os.path.join(data_dir, "sf0.001"))
    v.drop("payer").write.parquet(str(tmp_path / "missing"))
    v.withColumn("age", F.col("age").cast("string")).write.parquet(str(tmp_path / "retyped"))
    for bad in ("missing", "retyped"):
        with pytest.raises(SchemaMismatchError):
            ingest_visits(spark, str(tmp_path / bad), str(tmp_path / f"t_{bad}"))


def test_ingest_of_many_files_is_all_or_nothing(spark, data_dir, tmp_path):
    v = read_visits(spark, os.path.join(data_dir, "sf0.001"))
    source, table = tmp_path / "new files", str(tmp_path / "visits")
    v.repartition(12).write.parquet(str(source))
    assert ingest_visits(spark, str(source), table) == 12
    v.limit(5).coalesce(1).write.mode("append").parquet(str(source))
    v.limit(5).withColumn("age", F.col("age").cast("string")).coalesce(1).write.mode("append").parquet(str(source))
    with pytest.raises(SchemaMismatchError):
        ingest_visits(spark, str(source), table)
    assert same(read_ingested(spark, table), v)


def test_stream_restart_neither_loses_nor_repeats(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    v = read_visits(spark, root)
    landing = tmp_path / "landing"
    v.where(F.col("received_at") < "2016-01-01").write.parquet(str(landing / "part1"))
    scores, _ = checked_score_file(spark, root, "2015_icd10_update.csv")
    counts = str(tmp_path / "counts")
    ck = str(tmp_path / "ck")
    stream_unmatched_counts(visit_stream(spark, str(landing / "*")), scores, counts, ck)
    v.where(F.col("received_at") >= "2016-01-01").write.parquet(str(landing / "part2"))
    stream_unmatched_counts(visit_stream(spark, str(landing / "*")), scores, counts, ck)
    stream_unmatched_counts(visit_stream(spark, str(landing / "*")), scores, counts, ck)
    assert same(read_counts(spark, counts), unmatched_code_counts(v, scores))


def test_streamed_daily_totals_match_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    streamed = streams.stream_daily_class_totals(spark, root)
    scored = reports.latest_scored(spark, root)
    batch = class_totals(scored.withColumn("day", utc_date(F.col("discharge_at"))), ["facility_id", "day"])
    assert same(streamed, batch.select(*streamed.columns))


def test_daily_totals_read_a_first_batch_three_times(spark, data_dir, tmp_path):
    """For its ids, for the totals and for its whole visits; its first rows also show that it isn't empty."""
    root = os.path.join(data_dir, "sf0.01")
    scores, rows = checked_score_file(spark, root, "2015_icd10_update.csv")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    visits = streams.arriving_visits(spark, root)
    stream = visits.mapInArrow(counted, visits.schema)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        stream_jobs.stream_daily_totals(stream, scores, *[str(tmp_path / d) for d in ("latest", "totals", "checkpoint")], rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert 3 <= read.value / read_visits(spark, root).count() < 4


VISIT = "visit_id bigint, discharge_at timestamp, received_at timestamp, dx string"


def made_up(spark, *rows):
    """Made-up visits: id, month of discharge in 2016 (None: unknown), month of arrival, code."""
    day = [(i, m and dt.datetime(2016, m, 10), dt.datetime(2016, r, 11), dx) for i, m, r, dx in rows]
    return spark.createDataFrame(day, VISIT)


def codes(df):
    return sorted((r["visit_id"], r["dx"]) for r in df.collect())


def months(table):
    return {p.name.split("=")[1]: {f.name for f in p.glob("*.parquet")} for p in table.glob("discharge_month=*")}


def test_correction_moves_a_visit_and_rewrites_only_its_months(spark, tmp_path):
    table = tmp_path / "t"
    upsert(str(table), made_up(spark, (1, 1, 1, "A"), (2, 2, 2, "B"), (3, 3, 3, "C"), (4, None, 4, "D")))
    before = months(table)
    got = upsert(str(table), made_up(spark, (2, 3, 5, "E"), (1, 1, 1, "A")))
    assert codes(got) == [(1, "A"), (2, "E"), (3, "C"), (4, "D")]
    after = months(table)
    assert after["__HIVE_DEFAULT_PARTITION__"] == before["__HIVE_DEFAULT_PARTITION__"]
    assert after["2016-03-01"] != before["2016-03-01"]
    got = upsert(str(table), made_up(spark, (4, 1, 6, "F"), (2, 2, 4, "old")))
    assert codes(got) == [(1, "A"), (2, "E"), (3, "C"), (4, "F")]


@pytest.mark.parametrize("written", ["2016-01-01", "2016-03-01"])
def test_replay_after_a_half_finished_merge(spark, tmp_path, written):
    table = str(tmp_path / "t")
    upsert(table, made_up(spark, (1, 1, 1, "A"), (2, 1, 1, "B"), (3, 3, 3, "C")))
    fix = made_up(spark, (2, 3, 5, "E"))
    rows, emptied = merge_visits(table, fix)
    assert emptied == []
    replace_months(rows.where(F.col("discharge_month") == written), [], table)
    assert codes(upsert(table, fix)) == [(1, "A"), (2, "E"), (3, "C")]


def test_merge_reads_only_touched_months(spark, tmp_path):
    table = str(tmp_path / "t")
    upsert(table, made_up(spark, (1, 1, 1, "A"), (2, 2, 2, "B")))
    rows, _ = merge_visits(table, made_up(spark, (2, 2, 5, "E")))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*discharge_month", plan)
    assert codes(rows) == [(2, "E")]


def test_empty_input_gives_an_empty_table(spark, tmp_path):
    assert codes(upsert(str(tmp_path / "t"), made_up(spark))) == []
    assert codes(upsert(str(tmp_path / "t"), made_up(spark, (1, 1, 1, "A")))) == [(1, "A")]


def test_first_batch_is_read_whole_only_twice(spark, tmp_path):
    """Once for its ids and once for its whole visits; its first rows also show that it isn't empty."""
    read = spark.sparkContext.accumulator(0)
    batch = made_up(spark, *[(i % 100, i % 3 or None, 1 + i // 100, str(i)) for i in range(400)])

    def counted(visit):
        read.add(1)
        return visit

    got = upsert(str(tmp_path / "t"), spark.createDataFrame(batch.rdd.map(counted), batch.schema))
    assert codes(got) == [(i, str(300 + i)) for i in range(100)]
    assert 2 * 400 <= read.value < 3 * 400


@pytest.mark.parametrize("rows", [[], [(1, 1, 1, "A"), (2, None, 1, "B")]])
def test_empty_batch_changes_nothing(spark, tmp_path, rows):
    """Also one whose emptiness shows only as it is read."""
    table = str(tmp_path / "t")
    upsert(table, made_up(spark, *rows))
    found = codes(upsert(table, made_up(spark, (3, 1, 1, "C")).where(F.length("dx") > 1)))
    assert found == [(i, dx) for i, _, _, dx in rows]


def test_versions_in_several_months_of_one_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "VISITS_PER_FILE", 1)
    table = str(tmp_path / "t")
    upsert(table, made_up(spark, (1, 1, 1, "A"), (2, 1, 1, "B"), (3, 3, 3, "C"), (4, 3, 3, "D")))
    batch = made_up(spark, (1, 1, 2, "A2"), (1, 2, 4, "A4"), (1, 3, 3, "A3"), (2, None, 4, "B4"), (3, 3, 2, "old"))
    for _ in range(2):
        assert codes(upsert(table, batch)) == [(1, "A4"), (2, "B4"), (3, "C"), (4, "D")]


def test_stored_scores_stay_and_new_visits_are_scored(spark, tmp_path):
    def merged(profile, *rows):
        scores = score_set(spark, [score_row("A", profile)])
        got = upsert(str(tmp_path / "t"), made_up(spark, *rows), lambda visits: complete_scores(visits, scores))
        return sorted((r.visit_id, r.drug, r.injury, r.unc) for r in got.collect())

    assert merged("D", (1, 1, 1, "A"), (2, 1, 1, "A")) == [(1, 1, 0, 0), (2, 1, 0, 0)]
    assert merged("I", (2, 1, 2, "A"), (3, 1, 1, None)) == [(1, 1, 0, 0), (2, 0, 1, 0), (3, 0, 0, 1)]


@pytest.mark.parametrize("job", [streams.upsert_scored_visits, streams.stream_upsert_scored_visits, streams.stream_daily_class_totals])
def test_whole_visits_are_moved_once_and_without_scores(spark, data_dir, tmp_path, monkeypatch, job):
    plans = []

    def recorded(rows, emptied, table):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace_months(rows, emptied, table)

    monkeypatch.setattr(upserts, "replace_months", recorded)
    monkeypatch.setattr(stream_jobs, "replace_months", recorded)
    job(spark, os.path.join(data_dir, "sf0.001"), target=str(tmp_path / "t"))
    above, *moves = plans[-1].split("Exchange hashpartitioning")
    assert "BroadcastHashJoin" in above and len(moves) == 1
