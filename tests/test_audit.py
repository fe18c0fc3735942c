"""Audit counters: NULL comparisons are false, rounding before comparing, gates, layouts."""

from helpers import score_row, score_set

from edscoring.operators.audit import (
    FRACTIONAL_ICD9_LAYOUT,
    ICD9_LAYOUT,
    ICD10_LAYOUT,
    audit_report,
    catalog_drift,
    changed_codes,
)


def report(spark, old_rows, new_rows, layout=ICD10_LAYOUT, gate="strict"):
    return audit_report(score_set(spark, old_rows), score_set(spark, new_rows), layout, gate).first().asDict()


def test_change_to_null_is_not_a_change(spark):
    r = report(spark, [score_row("A", "E1", noner=None)], [score_row("A", "E1")])
    assert r["ed_score_change"] == 0


def test_rounding_then_compare(spark):
    assert report(spark, [score_row("A", "E1")], [score_row("A", "LO")])["ed_score_change"] == 0
    assert report(spark, [score_row("A", "LO")], [score_row("A", "HI")])["ed_score_change"] == 1


def test_fraction_passes_only_lenient_gate(spark):
    strict = report(spark, [score_row("A", "F")], [score_row("A", "E1")], gate="strict")
    lenient = report(spark, [score_row("A", "F")], [score_row("A", "E1")], gate="lenient")
    assert strict["ed_score_change"] == 0 and lenient["ed_score_change"] == 1
    assert strict["cat2uncat"] == strict["uncat2cat"] == 0
    assert strict["fractional_unclassified"] == 1


def test_removed_ed_is_subset_of_change(spark):
    r = report(spark, [score_row("A", "EI")], [score_row("A", "I")])
    assert r["ed_score_change"] == 1 and r["remove_er_scoring"] == 1


def test_empty_inputs_give_nulls(spark):
    r = report(spark, [], [])
    assert all(v is None for v in r.values())


def test_layouts():
    assert FRACTIONAL_ICD9_LAYOUT.index("fractional_unc") == FRACTIONAL_ICD9_LAYOUT.index("added_mapped_ermap") - 1
    assert ICD10_LAYOUT[:3] == ["deleted", "deleted_unclassified", "deleted_classified"]
    assert ICD10_LAYOUT.index("fractional_unclassified") == ICD10_LAYOUT.index("added_mapped_ermap") + 1
    assert len(ICD9_LAYOUT) == 12 and len(ICD10_LAYOUT) == 15


def band_sets(spark):
    old = [score_row("d1", "U"), score_row("d2", "E1"), score_row("c1", "E1"), score_row("u1", "U"),
           score_row("x1", "A"), score_row("same", "E1")]
    new = [score_row("a1", "U"), score_row("a2", "I"), score_row("a3", "E1"), score_row("c1", "U"),
           score_row("u1", "E1"), score_row("x1", "D"), score_row("same", "E1")]
    return score_set(spark, old), score_set(spark, new)


def test_self_audit_shows_no_change(spark):
    old, _ = band_sets(spark)
    r = audit_report(old, old, ICD10_LAYOUT, "lenient").first().asDict()
    assert all(r[k] == 0 for k in ICD10_LAYOUT)
    assert changed_codes(old, old).count() == 0


def test_swapping_sides_swaps_counters(spark):
    old, new = band_sets(spark)
    a = audit_report(old, new, ICD9_LAYOUT).first()
    b = audit_report(new, old, ICD9_LAYOUT).first()
    assert (a["added"], a["deleted"]) == (b["deleted"], b["added"]) == (3, 2)
    assert (a["cat2uncat"], a["uncat2cat"]) == (b["uncat2cat"], b["cat2uncat"]) == (1, 1)
    codes = {r["dx"]: r for r in changed_codes(old, new).collect()}
    assert set(codes) == {"d1", "d2", "a1", "a2", "a3", "c1", "u1", "x1"}
    assert codes["x1"]["special_score_change"] and not codes["x1"]["ed_score_change"]


def test_catalog_drift(spark):
    old = spark.createDataFrame([("1",), ("2",), ("3",)], "dx string")
    new = spark.createDataFrame([("2",), ("3",), ("4",), ("4",)], "dx string")
    scores = score_set(spark, [score_row("1", "E1"), score_row("3", "U")])
    assert tuple(catalog_drift(old, new, scores).first()) == (1, 1, 1)
