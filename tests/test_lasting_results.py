"""What jobs store can be found and continued by the next run."""

import os
from pathlib import Path

import pytest
from helpers import score_row, score_set
from pyspark.sql import functions as F

from edscoring.operators.checks import KeyConflictError
from edscoring.plans import builds, common, reports, scoring, streams
from edscoring.session import lasting_folder, run_folder
from edscoring.sources.sinks import (
    MissingScoreSetError,
    export_scores,
    materialize_table,
    read_exported,
    select_score_set,
    store_score_sets,
)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_build_replaces_its_named_table(spark, root):
    first = builds.build_icd9_2009_from_staging(spark, root)
    before = spark.table("icd9_2009").inputFiles()
    second = builds.build_icd9_2009_from_staging(spark, root)
    assert spark.table("icd9_2009").inputFiles() != before
    assert first.count() == second.count() == spark.table("icd9_2009").count() > 0


def test_failed_key_check_keeps_the_old_table_and_reports_every_key(spark, tmp_path):
    codes = spark.range(30).select(F.col("id").cast("string").alias("dx"))
    materialize_table(codes, "kept_codes", str(tmp_path / "a"), key="dx")
    with pytest.raises(KeyConflictError) as error:
        repeated = codes.union(codes.where("dx < 25"))
        materialize_table(repeated, "kept_codes", str(tmp_path / "b"), key="dx")
    assert error.value.total_bad == 25
    assert spark.read.parquet(error.value.path).count() == 25
    assert spark.table("kept_codes").count() == 30


def test_view_of_the_same_name_stays_apart(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("seen_twice")
    for k in (2, 3):
        materialize_table(spark.range(k), "seen_twice", str(tmp_path / str(k)))
        assert spark.table("default.seen_twice").count() == k
    assert spark.table("seen_twice").count() == 1


def test_second_ingest_adds_nothing(spark, root):
    once = streams.ingest_visits(spark, root).count()
    assert streams.ingest_visits(spark, root).count() == once == common.visits(spark, root).count()


def test_stream_continues_from_its_checkpoint(spark, root):
    once = streams.stream_score_visits(spark, root).count()
    assert streams.stream_score_visits(spark, root).count() == once == common.visits(spark, root).count()


def test_stored_collection_is_read_without_a_new_build(spark, root):
    builds.publish_score_collection(spark, root).collect()
    one = builds.select_score_set(spark, root).inputFiles()
    assert builds.select_score_set(spark, root).inputFiles() == one


def test_publishing_twice_keeps_both_exports(spark, root):
    first = sorted(map(tuple, builds.publish_score_collection(spark, root).collect()))
    assert sorted(map(tuple, builds.publish_score_collection(spark, root).collect())) == first
    exports = sorted(Path(lasting_folder(spark, "score_sets", root) + "_csv").iterdir())
    assert len(exports) >= 2 and all({r for r, _ in first} == {f.name for f in e.iterdir()} for e in exports)


def test_a_revision_with_repeated_codes_leaves_the_collection_as_it_was(spark, tmp_path):
    folder = str(tmp_path / "sets")
    store_score_sets({"a": score_set(spark, [score_row("1", "U")]), "b": score_set(spark, [score_row("2", "U")])}, folder)
    better, repeated = score_set(spark, [score_row("3", "U")]), score_set(spark, [score_row("4", "U")] * 2)
    with pytest.raises(KeyConflictError):
        store_score_sets({"a": better, "b": repeated}, folder)
    assert [select_score_set(spark, folder, name).first().dx for name in "ab"] == ["1", "2"]
    store_score_sets({"a": better}, folder)
    assert [select_score_set(spark, folder, name).first().dx for name in "ab"] == ["3", "2"]


def test_a_revision_that_is_not_stored_is_refused_or_built(spark, root, tmp_path):
    folder = str(tmp_path / "sets")
    with pytest.raises(MissingScoreSetError):
        select_score_set(spark, folder, "icd9_2009")
    store_score_sets({"icd9_2009": score_set(spark, [score_row("1", "U")])}, folder)
    with pytest.raises(MissingScoreSetError, match="icd10_2017"):
        select_score_set(spark, folder, "icd10_2017")
    with pytest.raises(ValueError, match="icd11"):
        builds.select_score_set(spark, root, "icd11")

    inputs = tmp_path / "inputs"
    inputs.symlink_to(root)
    store_score_sets({"icd9_2009": score_set(spark, [score_row("1", "U")])}, lasting_folder(spark, "score_sets", str(inputs)))
    assert scoring.score_visits_with_revision(spark, str(inputs), "icd10_2017").where("unc = 0").count() > 0


def test_build_exports_where_it_is_told(spark, root, tmp_path):
    built = builds.build_icd9_2017_from_patch(spark, root, export_to=str(tmp_path / "out"))
    assert read_exported(spark, str(tmp_path / "out")).count() == built.count()


@pytest.mark.parametrize(
    "job",
    [scoring.unmatched_code_counts, scoring.quarantine_unscorable_visits, builds.load_score_csv]
    + [common.checked_score_file],
)
def test_unknown_score_file_is_refused(spark, root, job):
    with pytest.raises(ValueError, match="no score file"):
        job(spark, root, "missing.csv")


def test_stored_revision_and_its_export_score_alike(spark, root):
    stored = scoring.score_visits_with_revision(spark, root)
    folder = export_scores(builds.icd10_2017_set(spark, root), run_folder(spark, "exported"))
    exported = scoring.score_visits_with_revision(spark, root, folder)
    assert stored.count() == common.visits(spark, root).count()
    assert stored.exceptAll(exported).isEmpty() and stored.where("unc = 0").count() > 0
    with pytest.raises(ValueError):
        scoring.score_visits_with_revision(spark, root, "icd11")


def test_code_version_drift(spark, tmp_path):
    # Invented visits: 1 is corrected to version 10, 4 lies before the switch.
    rows = [
        (1, 7, "2015-10-02", "2015-10-02", 9), (1, 7, "2015-10-02", "2015-10-03", 10), (2, 7, "2015-10-31", "2015-11-01", 9),
        (3, 7, "2015-10-05", "2015-10-05", None), (4, 7, "2015-09-30", "2015-10-05", 9), (5, 8, "2015-11-01", "2015-11-02", 10),
    ]
    visits = spark.createDataFrame(rows, "visit_id bigint, facility_id int, discharge_at string, received_at string, dx_version int")
    visits = visits.withColumns({c: F.col(c).cast("timestamp") for c in ("discharge_at", "received_at")})
    visits.write.parquet(str(tmp_path / "ed_visits.parquet"))
    found = reports.facility_code_version_drift(spark, str(tmp_path)).collect()
    assert sorted((r.facility_id, str(r.month), r.visits, r.icd9_visits) for r in found) == [
        (7, "2015-10-01", 3, 1), (8, "2015-11-01", 1, 0)
    ]
