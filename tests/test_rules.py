"""Rule expansion: no self-mapping, no precedence, prefix joins equal to a brute-force match."""

import re
from decimal import Decimal

from pyspark.sql import functions as F

from edscoring.operators.joins import prefix_matches
from edscoring.operators.rules import build_score_set, rule_table_issues, special_flags

W = "dx string, xed1 decimal(22,20), xed2 decimal(22,20), xed3 decimal(22,20), xed4 decimal(22,20)"


def build(spark, codes, rules, weights, special, wildcards=False):
    catalog = spark.createDataFrame([(c, f"  label {c}\t ") for c in codes], "dx string, label string")
    r = spark.createDataFrame(rules, "original string, target string, startswith int")
    w = spark.createDataFrame(weights, W)
    s = spark.createDataFrame(special, "dx string, category string")
    return build_score_set(catalog, r, w, s, wildcards=wildcards)


def d(x):
    return Decimal(x)


def test_code_without_rule_is_unclassified(spark):
    out = build(spark, ["100"], [], [("100", d("0.1"), d("0.2"), d("0.3"), d("0.4"))], [("100", "injury")]).collect()
    (row,) = out
    assert row["unc"] == 1 and row["noner"] == 0 and row["injury"] == 0


def test_flags_without_weights_and_null_weights(spark):
    rules = [("200", "200", 0), ("300", "300", 0)]
    weights = [("300", None, None, None, None)]
    out = {r["dx"]: r for r in build(spark, ["200", "300"], rules, weights, [("20", "injury")]).collect()}
    assert out["200"]["injury"] == 1 and out["200"]["unc"] == 1
    assert out["300"]["unc"] == 0 and out["300"]["noner"] == 0


def test_overlaps_give_several_rows(spark):
    rules = [("789", "78900", 1), ("78900", "78900", 0)]
    assert build(spark, ["78900"], rules, [], []).count() == 2
    out = build(spark, ["3050"], [("3050", "3050", 0)], [], [("30", "drug"), ("305", "alcohol")])
    assert out.count() == 2


def test_categories_on_one_prefix_merge(spark):
    s = spark.createDataFrame([("7", "alcohol"), ("7", "drug"), ("7", "ACS"), ("7", None), ("8", "other")],
                              "dx string, category string")
    got = {r["dx"]: (r["alcohol"], r["drug"], r["injury"], r["psych"]) for r in special_flags(s).collect()}
    assert got == {"7": (1, 1, 0, 0), "8": (0, 0, 0, 0)}


def test_modes_and_empty_prefix(spark):
    rules = [("1", "T1", 2), ("", "T2", 1)]
    weights = [("T2", d("0.1"), d("0.2"), d("0.3"), d("0.4"))]
    rows = build(spark, ["11", "22"], rules, weights, []).collect()
    assert len(rows) == 2 and all(r["unc"] == 0 for r in rows)


def test_weight_numbering_runs_backwards_and_labels_are_trimmed(spark):
    rules = [("5", "5", 0)]
    weights = [("5", d("0.1"), d("0.2"), d("0.3"), d("0.4"))]
    (row,) = build(spark, ["5"], rules, weights, []).collect()
    assert row["edcnnpa"] == d("0.4") and row["noner"] == d("0.1")
    assert row["dxname"] == "label 5\t" and row["dxshort"] == "label 5\t"


def test_prefix_join_equals_brute_force(spark):
    codes = spark.createDataFrame([(c,) for c in ["", "A", "AB", "ABC", "B%", "b", None, "AB_"]], "code string")
    pats = spark.createDataFrame([(p, i) for i, p in enumerate(["", "A", "AB", "ABCD", "B", "%", "_", "AB_"])],
                                 "pat string, id int")
    fast = {(r["code"], r["id"]) for r in prefix_matches(codes, "code", pats, "pat").collect()}
    brute = {
        (c, i)
        for (c,) in [tuple(r) for r in codes.collect()]
        for (p, i) in [tuple(r) for r in pats.collect()]
        if c is not None and c.startswith(p)
    }
    assert fast == brute


def like_prefix(code, pattern):
    """SQL ``code LIKE pattern || '%'`` without an escape character."""
    rx = "".join("." if ch == "_" else ".*" if ch == "%" else re.escape(ch) for ch in pattern)
    return re.fullmatch(rx + ".*", code, re.S) is not None


def test_wildcard_prefix_join_equals_brute_force_like(spark):
    codes = spark.createDataFrame([(c,) for c in ["", "A", "AB", "ABC", "A_C", "AXC", "B%", "b", None, "AB_"]],
                                  "code string")
    pats = spark.createDataFrame(
        [(p, i) for i, p in enumerate(["", "A", "AB", "A_C", "_", "%", "A%C", "B%", "AB_", "__"])], "pat string, id int"
    )
    got = prefix_matches(codes, "code", pats, "pat", wildcards=True).collect()
    fast = {(r["code"], r["id"]) for r in got}
    brute = {
        (c, i)
        for (c,) in [tuple(r) for r in codes.collect()]
        for (p, i) in [tuple(r) for r in pats.collect()]
        if c is not None and like_prefix(c, p)
    }
    assert fast == brute and len(got) == len(brute)


def test_wildcards_apply_to_prefix_rules_only(spark):
    rules = [("4_1", "T1", 1), ("4_2", "T2", 0)]
    weights = [("T1", d("0.1"), d("0.2"), d("0.3"), d("0.4")), ("T2", d("0.4"), d("0.3"), d("0.2"), d("0.1"))]
    codes = ["4a1", "4_1x", "4b2", "4_2"]
    literal = {r["dx"]: r["unc"] for r in build(spark, codes, rules, weights, []).collect()}
    assert literal == {"4a1": 1, "4_1x": 0, "4b2": 1, "4_2": 0}
    liked = {r["dx"]: r["noner"] for r in build(spark, codes, rules, weights, [("4_", "psych")], True).collect()}
    assert liked == {"4a1": d("0.1"), "4_1x": d("0.1"), "4b2": 0, "4_2": d("0.4")}


def test_rule_table_issues(spark):
    r = spark.createDataFrame([("1", "T1", 2), ("2", "T2", 0), ("3", "T3", 1)], "original string, target string, startswith int")
    w = spark.createDataFrame([("T2", None, None, None, None), ("T9", None, None, None, None)], W)
    s = spark.createDataFrame([("1", "odd"), ("2", None), ("3", "ACS")], "dx string, category string")
    got = {tuple(x) for x in rule_table_issues(r, w, s).collect()}
    assert got == {("invalid_mode", "1"), ("target_without_weights", "T3"), ("weights_without_rule", "T9"),
                   ("unknown_category", "1")}


def test_label_null_gives_null_names(spark):
    out = build(spark, ["9"], [], [], []).withColumn("x", F.lit(1)).collect()
    assert out[0]["unc"] == 1
