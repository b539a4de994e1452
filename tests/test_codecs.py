"""Payload decoding, application line splitting, number and text parsing,
on small rows built here (odd rows included)."""

import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from creditflow.functions.json_codec import encode_application, with_decoded_application
from creditflow.functions.numbers import parse_decimal_comma, parse_int32
from creditflow.functions.text import contract_file_name, normalize_nfkd, rate_percent, rate_text
from creditflow.functions.timefmt import format_utc_seconds, parse_utc_seconds, utc_day
from creditflow.operators.applications import line_rejects, project_positional
from creditflow.sources.applications import scan_application_lines

# Payloads made up for the test, deliberately broken ones included:
# (payload, ID, debt, mix, cards, interest, corrupt, malformed)
PAYLOADS = [
    ('{"ID": "C1", "Outstanding_Debt": 809.98, "Credit_Mix": "Good", "Num_Credit_Card": 3, "Interest_Rate": 12}',
     "C1", 809.98, "Good", 3, 12, False, False),
    ('{"ID": 17, "Outstanding_Debt": NaN, "Num_Credit_Card": 12.0, "Interest_Rate": "3"}',
     "17", "nan", None, None, None, True, False),
    ('{"ID": "x", "Outstanding_Debt": "1.5", "Num_Credit_Card": 3000000000, "Interest_Rate": 12.5}',
     "x", None, None, None, None, True, False),
    ('{"ID": "x", "Outstanding_Debt": "NaN", "Interest_Rate": 1}', "x", None, None, None, 1, True, False),
    ('{"id": "x", "credit_mix": "Bad", "Extra": "long free text"}', None, None, None, None, None, False, False),
    ('{"ID": null, "Credit_Mix": null, "Num_Credit_Card": null}', None, None, None, None, None, False, False),
    ('{"ID": "C", "Outstanding_Debt": ', None, None, None, None, None, True, True),
    ("{'ID': 'C'}", None, None, None, None, None, True, True),
    (" \t ", None, None, None, None, None, True, True),
    ('[{"ID": "C"}]', None, None, None, None, None, True, True),
    ("null", None, None, None, None, None, True, True),
    ("[]", None, None, None, None, None, True, True),
    ("", None, None, None, None, None, False, False),
    (None, None, None, None, None, None, False, False),
    ('{"Outstanding_Debt": "x", "Num_Credit_Card": 1.5}', None, None, None, None, None, True, False),
    ('{"ID": "C2", "Outstanding_Debt": 1494.26, "Interest_Rate": -100}', "C2", 1494.26, None, None, -100, False, False),
]


def test_decode(spark):
    df = spark.createDataFrame([(i, None if p[0] is None else p[0].encode()) for i, p in enumerate(PAYLOADS)],
                               "i int, value binary")
    got = {r["i"]: r["d"] for r in with_decoded_application(df, "value", "d").collect()}
    for i, p in enumerate(PAYLOADS):
        d = got[i]
        debt = d["Outstanding_Debt"]
        if p[2] == "nan":
            assert debt != debt
        elif p[2] is None:
            assert debt is None, p[0]
        else:
            assert debt == pytest.approx(p[2], rel=1e-7)
        assert (d["ID"], d["Credit_Mix"], d["Num_Credit_Card"], d["Interest_Rate"]) == p[1:2] + p[3:6], p[0]
        assert (d["corrupt"], d["malformed"]) == (p[6], p[7]), p[0]


def test_encode_roundtrip(spark):
    df = spark.createDataFrame([("C1", 809.98, "Góod", 3, 12), (None, 1e-3, None, -1, 0)],
                               "ID string, d double, m string, c int, n int")
    enc = df.select(encode_application(F.col("ID"), F.col("d"), F.col("m"), F.col("c"), F.col("n")).alias("v"))
    back = with_decoded_application(enc.select(F.col("v").cast("binary").alias("v")), "v", "x").select("x.*").collect()
    assert back[0]["ID"] == "C1" and back[0]["Credit_Mix"] == "Góod" and not back[0]["corrupt"]
    assert back[1]["ID"] is None and back[1]["Num_Credit_Card"] == -1 and not back[1]["corrupt"]


# Application file lines made up for the test: headers, quoting, bad numbers,
# short and empty lines.
LINES = [
    ("a.csv", 1, "ID;x;x;x;x;x;Num_Credit_Card;Interest_Rate;x;x;x;x;x;Credit_Mix;Outstanding_Debt;x;x;x"),
    ("a.csv", 2, "C1;r;May;18;\"Sales; retail \"\"senior\"\"\";1;3;12;1;1;1;1;1;Good;809,98;1;a;1\r"),
    ("a.csv", 3, ""),
    ("a.csv", 4, "C2;r;May;18;x;1; 3 ;12_;1;1;1;1;1;Bad;1.000,50"),
    ("a.csv", 5, "C3;r;May;18;x;1;3.0;12;1;1;1;1;1;Bad;12"),
    ("a.csv", 6, "C4;r;May"),
    ("a.csv", 7, "ID;x;x;x;x;x;Num_Credit_Card;Interest_Rate;x;x;x;x;x;Credit_Mix;Outstanding_Debt;x;x;x"),
    ("a.csv", 8, "C5;;;;;;-100;7;;;;;;;  812,5 ;;;;extra;fields"),
    ("a.csv", 9, "C6;r;May;18;x;1;3;12;1;1;1;1;1;Good;"),
    ("b.csv", 1, "header"),
    ("b.csv", 2, "\r"),
]


@pytest.fixture(scope="module")
def typed(spark):
    lines = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    return {(r["source_file"], r["line_no"]): r for r in project_positional(scan_application_lines(lines)).collect()}


def test_scan_skips_headers_and_empty(typed):
    assert set(typed) == {("a.csv", n) for n in (2, 4, 5, 6, 7, 8, 9)}


def test_quoted_field_and_positions(spark):
    lines = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    r = {x["line_no"]: x for x in scan_application_lines(lines).collect()}
    assert r[2]["f4"] == 'Sales; retail "senior"' and r[2]["f14"] == "809,98" and r[2]["n_fields"] == 18
    assert r[6]["f3"] is None and r[6]["n_fields"] == 3
    assert r[8]["f1"] is None and r[8]["f17"] is None and r[8]["n_fields"] == 20


def test_typing_and_rejects(spark, typed):
    t = typed
    assert (t[("a.csv", 2)]["Outstanding_Debt"], t[("a.csv", 2)]["valid"]) == (809.98, True)
    assert t[("a.csv", 4)]["Num_Credit_Card"] == 3 and t[("a.csv", 4)]["Interest_Rate"] is None
    assert t[("a.csv", 4)]["Outstanding_Debt"] is None
    assert t[("a.csv", 5)]["Num_Credit_Card"] is None
    assert t[("a.csv", 8)]["Outstanding_Debt"] == 812.5 and t[("a.csv", 8)]["Num_Credit_Card"] == -100
    lines = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    rej = {r["line_no"]: r["reason"] for r in
           line_rejects(project_positional(scan_application_lines(lines))).collect()}
    assert rej == {4: "bad_interest", 5: "bad_cards", 6: "short_row", 7: "bad_cards", 9: "bad_debt"}


def test_numbers(spark):
    vals = ["809,98", "809.98", "  812,5 ", "1.000,50", "483,56_", "", None, "-3", "+2.", ".5", "1e5"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_decimal_comma(F.col("t"))).collect()]
    assert got == [809.98, 809.98, 812.5, None, None, None, None, -3.0, 2.0, 0.5, None]
    ints = ["3", " 3 ", "3.0", "12_", "", None, "-100", "2147483648", "+7"]
    df = spark.createDataFrame([(v,) for v in ints], "t string")
    assert [r[0] for r in df.select(parse_int32(F.col("t"))).collect()] == [3, 3, None, None, None, None, -100, None, 7]


def test_rate_texts(spark):
    assert rate_text(0.07) == "0.07" and rate_text(0.075) == "0.075"
    df = spark.createDataFrame([(0.05,), (0.075,), (0.07,), (0.12,), (None,), (1.0,)], "r double")
    assert [r[0] for r in df.select(rate_percent(F.col("r"))).collect()] == \
        ["5.0%", "7.5%", "7.0%", "12.0%", None, "100.0%"]


def test_file_names(spark):
    ids = ["C000000123", " c1 ", "../x", "a/b", "ł~"]
    df = spark.createDataFrame([(i,) for i in ids], "ID string")
    got = [r[0] for r in df.select(contract_file_name(F.col("ID"))).collect()]
    assert got == ["umowy/C000000123_umowa.pdf", "umowy/+c1+_umowa.pdf", "umowy/..%2Fx_umowa.pdf",
                   "umowy/a%2Fb_umowa.pdf", "umowy/%C5%82%7E_umowa.pdf"]


def test_nfkd(spark):
    names = ["Łucja Żółć", unicodedata.normalize("NFD", "Żółć"), None, "ﬁ"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_nfkd(F.col("n"))).collect()]
    assert len(got[0]) == 13 and got[0][0] == "Ł"
    assert got[1] == unicodedata.normalize("NFKD", "Żółć") and got[2] is None and got[3] == "fi"


def test_time_text(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 2, 1, 40, 39, 990000),), (datetime(1969, 12, 31, 23, 59, 59, 500000),)],
                               "t timestamp")
    out = df.select(format_utc_seconds(F.col("t")).alias("s"), utc_day(F.col("t")).alias("d"))
    out = out.select("s", "d", parse_utc_seconds(F.col("s")).alias("p")).collect()
    assert out[0]["s"] == "2026-03-02 01:40:39" and out[0]["p"] == datetime(2026, 3, 2, 1, 40, 39)
    assert out[1]["s"] == "1969-12-31 23:59:59" and str(out[1]["d"]) == "1969-12-31"


def test_name_files(spark, tmp_path):
    from creditflow.operators.contracts import names_last_wins
    from creditflow.sources.names import read_name_files
    # Made-up lookup lines for the test: a correction, an empty name, an empty id.
    (tmp_path / "names.csv").write_text("1;Anna\n2;Łucja Żółć\n1;Ewa\r\n;Nobody\n3;\n\n", encoding="utf-8")
    lines = read_name_files(spark, str(tmp_path))
    got = sorted((r["borrower_id"] or "", r["full_name"] or "", r["line_no"]) for r in lines.collect())
    assert got == [("", "Nobody", 4), ("1", "Anna", 1), ("1", "Ewa", 3), ("2", "Łucja Żółć", 2), ("3", "", 5)]
    lk = {r["borrower_id"]: r["full_name"] for r in names_last_wins(lines).collect()}
    assert lk == {"1": "Ewa", "2": "Łucja Żółć", "3": None}


def test_raw_application_files(spark, tmp_path):
    from creditflow.sources.applications import read_text_lines
    # Made-up application file: header, one good line, one short line.
    (tmp_path / "apps.csv").write_text(
        "ID;a;b;c;d;e;Num_Credit_Card;Interest_Rate;i;j;k;l;m;Credit_Mix;Outstanding_Debt\n"
        "C1;x;x;x;x;x;3;12;x;x;x;x;x;Good;809,98\r\nC2;x\n", encoding="utf-8")
    typed = project_positional(scan_application_lines(read_text_lines(spark, str(tmp_path))))
    got = {r["line_no"]: (r["ID"], r["Outstanding_Debt"], r["valid"]) for r in typed.collect()}
    assert got == {2: ("C1", 809.98, True), 3: ("C2", None, False)}


def test_monitor_samples(spark, sf001):
    from creditflow.operators.history import monitor_counts
    printed = []
    def table():
        return spark.read.parquet(f"{sf001}/decision_entries.parquet")

    got = monitor_counts(table, every_seconds=0.2, samples=2, emit=printed.append)
    n = spark.read.parquet(f"{sf001}/decision_entries.parquet").count()
    assert [c for _, c in got] == [n, n] and len(printed) == 2
    assert len(got[0][0]) == 19 and got[0][0][4] == "-" and got[0][0][13] == ":"


def test_stream_raw_files(spark, tmp_path):
    from creditflow.plans.jobs import replay_application_files
    src = tmp_path / "in"
    src.mkdir()
    # Made-up application files for the test.
    (src / "a.csv").write_text("h\nC1;x;x;x;x;x;3;12;x;x;x;x;x;Good;809,98\n", encoding="utf-8")
    (src / "b.csv").write_text("h\n\nC2;x;x;x;x;x;4;30;x;x;x;x;x;Bad;10\r\nshort\n", encoding="utf-8")
    out = replay_application_files(spark, "", job_dir=str(tmp_path / "job"), raw_folder=str(src))
    got = sorted((r["source_file"].rsplit("/", 1)[1], r["line_no"], r["ID"]) for r in out.collect())
    assert got == [("a.csv", 2, "C1"), ("b.csv", 3, "C2")]
    rejects = spark.read.parquet(str(tmp_path / "job" / "rejects")).collect()
    assert [(r["line_no"], r["reason"]) for r in rejects] == [(4, "short_row")]


def test_line_numbers_across_splits(spark, tmp_path):
    from creditflow.sources.applications import read_text_lines
    # Made-up file long enough to be cut into several splits.
    lines = [f"C{i};x;{'y' * (i % 50)}" for i in range(20000)]
    lines[5] = ""
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 4
        got = {r["line_no"]: r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: line for i, line in enumerate(lines)}
