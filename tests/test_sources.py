"""Score files, staged sheets and exports: exact text, exact decimals, loud failures."""

import json
from decimal import Decimal

import pytest

from edscoring.operators.checks import check_primary_key
from edscoring.schema import SCORE_FILE_HEADER
from edscoring.sources.score_files import load_scores, parse_score_lines, score_file
from edscoring.sources.sinks import export_scores, read_exported
from edscoring.sources.staging import ICD9_2015_KEYS, extract_icd9_2009, invalid_staged_rows

ZERO9 = ",0,0,0,0,0,0,0,0,0"


def lines(spark, file_lines, name="f.csv"):
    rows = [(name, i + 1, text) for i, text in enumerate(file_lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_fields_nulls_and_quotes(spark):
    data = [SCORE_FILE_HEADER + "\r", 'A1,"x, ""y""",,0.33333333333333333333,0,0,0,0,0,0,0,\r', 'A2,"",z' + ZERO9]
    got = {r["dx"]: r for r in score_file(lines(spark, data), "f.csv").collect()}
    assert got["A1"]["dxname"] == 'x, "y"' and got["A1"]["dxshort"] is None
    assert got["A1"]["edcnnpa"] == Decimal("0.33333333333333333333") and got["A1"]["unc"] is None
    assert got["A2"]["dxname"] == "" and got["A2"]["dxshort"] == "z"


def test_codes_keep_leading_zeros(spark):
    data = [SCORE_FILE_HEADER, "007" + ",," + ZERO9]
    (row,) = score_file(lines(spark, data), "f.csv").collect()
    assert row["dx"] == "007"


def test_bad_header_fails(spark):
    data = ["dx,dxshort,dxname,edcnnpa,edcnpa,epct,noner,alcohol,drug,injury,psych,unc", "A,," + ZERO9]
    with pytest.raises(Exception, match="header"):
        score_file(lines(spark, data), "f.csv").collect()


def test_non_numeric_score_fails(spark):
    data = [SCORE_FILE_HEADER, "A,,,abc,0,0,0,0,0,0,0,0"]
    with pytest.raises(Exception, match="not a decimal"):
        score_file(lines(spark, data), "f.csv").collect()


def test_export_round_trip(spark, tmp_path):
    data = [SCORE_FILE_HEADER, 'B,"with, comma","with ""quote""",0.1,0.2,0.3,0.4,0,0,0,0,0',
            'A,"",,0.00000000000000000001' + ",0" * 8, "C, spaced ,x" + ZERO9]
    scores = score_file(lines(spark, data), "f.csv")
    folder = export_scores(scores, str(tmp_path / "out"))
    back = read_exported(spark, folder)
    assert [r["dx"] for r in back.orderBy("line_no").collect()] == ["A", "B", "C"]
    assert [r["line_no"] for r in back.orderBy("line_no").collect()] == [2, 3, 4]
    assert sorted(map(tuple, back.drop("line_no").collect())) == sorted(map(tuple, scores.collect()))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("*.csv"))
    assert "E-" not in text and text.splitlines()[0] == SCORE_FILE_HEADER
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1
    reloaded = load_scores(spark, folder)
    assert sorted(map(tuple, reloaded.collect())) == sorted(map(tuple, scores.collect()))


def staged(spark, rows):
    return spark.createDataFrame(rows, "id int, row_no int, data string")


def test_staged_keys_missing_null_and_case(spark):
    keys = '"Discharge DX": "1", "Dx Name": "n", "Dx Short Name": "s", '
    rest = ('"ED Care Needed, not Preventable/Avoidable": 0.12345678901234567891, '
            '"ED Care Needed, Preventable/Avoidable": "0.5", "Emergent, PC Treatable": null, '
            '"non-emergent": "0.1", "Alcohol": 0, "Drug": "0", "Injury": 0, "Psych": 0, "Unclassified": 1')
    (row,) = extract_icd9_2009(staged(spark, [(4, 1, "{" + keys + rest + "}"), (6, 1, '{"x": "abc"}')])).collect()
    assert row["edcnnpa"] == Decimal("0.12345678901234567891") and row["edcnpa"] == Decimal("0.5")
    assert row["epct"] is None and row["noner"] is None and row["unc"] == 1


@pytest.mark.parametrize("bad", ['""', '"abc"', "true", '" 0.5 "', '"1,5"'])
def test_staged_non_numeric_fails(spark, bad):
    data = '{"Discharge DX": "1", "Non-Emergent": ' + bad + "}"
    with pytest.raises(Exception):
        extract_icd9_2009(staged(spark, [(4, 1, data)])).collect()


def test_staged_exponent_numbers_stay_exact(spark):
    data = '{"Discharge DX": "1", "Non-Emergent": 3.3333333333333333333e-1, "Drug": "1e-20"}'
    (row,) = extract_icd9_2009(staged(spark, [(4, 1, data)])).collect()
    assert row["noner"] == Decimal("0.33333333333333333333") and row["drug"] == Decimal("1e-20")


@pytest.mark.parametrize("record", ["A,,,0,0", "A,," + ZERO9 + ",0", "A,,,abc,0,0,0,0,0,0,0,0"])
def test_key_check_refuses_malformed_records(spark, record):
    parsed = parse_score_lines(lines(spark, [SCORE_FILE_HEADER, record]))
    with pytest.raises(Exception, match="12 fields|not a decimal"):
        check_primary_key(parsed, ["file_name", "dx"]).collect()


def test_export_is_plain_without_ansi_mode(spark, tmp_path):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        scores = score_file(lines(spark, [SCORE_FILE_HEADER, "A,n,s,0.00000000000000000001" + ",0" * 7 + ",1"]), "f.csv")
        export_scores(scores, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text().splitlines()[1] == "A,n,s,0.00000000000000000001" + ",0" * 7 + ",1"


def test_invalid_staged_rows(spark):
    good = {k: "0" for k in ICD9_2015_KEYS}
    bad = dict(good)
    bad.pop("Drug")
    bad["Psych"] = None
    bad["injury"] = "0"
    bad.pop("Injury")
    bad["Alcohol"] = "n/a"
    rows = [(3, 1, json.dumps(good)), (3, 2, json.dumps(bad)), (6, 1, '{"Non-Emergent": "n/a"}')]
    got = [(r["id"], r["row_no"], r["bad_keys"]) for r in invalid_staged_rows(staged(spark, rows)).collect()]
    assert got == [(3, 2, ["Alcohol", "Drug", "Injury", "Psych"])]


def test_parse_keeps_line_numbers(spark):
    data = [SCORE_FILE_HEADER, "A,," + ZERO9, "", "B,," + ZERO9]
    got = [(r["line_no"], r["dx"]) for r in parse_score_lines(lines(spark, data)).orderBy("line_no").collect()]
    assert got == [(2, "A"), (4, "B")]
