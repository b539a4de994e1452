"""The per-file report against plain Python over the raw lines."""

import csv
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from creditflow.plans import files


def _int(t):
    t = None if t is None else t.strip(" ")
    if t and re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


def _dec(t):
    t = None if t is None else t.strip(" ").replace(",", ".")
    if t and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return float(t)
    return None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_file_report_brute_force(spark, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    lines = duckdb.connect().execute(
        f"SELECT source_file, line_no, line FROM '{d}/application_lines.parquet'").fetchall()
    rep = defaultdict(Counter)
    seen = defaultdict(set)
    for f, n, line in sorted(lines, key=lambda r: (r[0], r[1])):
        line = line[:-1] if line.endswith("\r") else line
        r = rep[f]
        r["total_lines"] += 1
        if n == 1:
            continue
        if line == "":
            r["empty_lines"] += 1
            continue
        r["data_lines"] += 1
        if line in seen[f]:
            r["repeated_lines"] += 1
        seen[f].add(line)
        fields = [x if x != "" else None for x in next(csv.reader([line], delimiter=";", quotechar='"'))]

        def get(i, fields=fields):
            return fields[i] if i < len(fields) else None

        if len(fields) < 15:
            r["short_row"] += 1
        elif _int(get(6)) is None:
            r["bad_cards"] += 1
        elif _int(get(7)) is None:
            r["bad_interest"] += 1
        elif _dec(get(14)) is None:
            r["bad_debt"] += 1
        else:
            r["published"] += 1
    got = {x["source_file"]: x.asDict() for x in files.application_file_report(spark, d).collect()}
    assert got.keys() == rep.keys()
    for f, r in rep.items():
        for k in ("total_lines", "empty_lines", "data_lines", "published", "short_row", "bad_cards",
                  "bad_interest", "bad_debt", "repeated_lines"):
            assert got[f][k] == r[k], (f, k)
        assert got[f]["data_lines"] == got[f]["published"] + sum(
            got[f][k] for k in ("short_row", "bad_cards", "bad_interest", "bad_debt"))
        assert got[f]["total_lines"] == 1 + got[f]["empty_lines"] + got[f]["data_lines"]
