"""Topic reports against an independent pure-Python model of decoding,
scoring and reporting, over every distinct record of the regular and the odd
tables."""

import math
import os
from collections import Counter, defaultdict
from datetime import timezone

import duckdb
import pytest

from creditflow.plans import topic
from test_topic_laws import _decode

SETS = ["sf0.01", "odd"]


def _dir(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _leaf(debt, mix, cards, interest):
    """Leaf and reject reason by the rules, reading fields in path order."""
    if debt is None:
        return None, "null_debt"
    if math.isnan(debt) or debt > 1494.26:
        if interest is None:
            return None, "null_interest"
        return ("L7" if interest <= 14 else "L8"), None
    if mix == "Bad":
        return "L1", None
    if mix == "Standard":
        if interest is None:
            return None, "null_interest"
        if interest > 20:
            return "L6", None
        if cards is None:
            return None, "null_cards"
        return ("L4" if cards <= 7 else "L5"), None
    if cards is None:
        return None, "null_cards"
    return ("L2" if cards <= 5 else "L3"), None


CLASS = {"L1": "Poor", "L2": "Good", "L3": "Standard", "L4": "Standard", "L5": "Poor",
         "L6": "Poor", "L7": "Standard", "L8": "Poor"}


@pytest.fixture(scope="module")
def model():
    out = {}
    for sf in SETS:
        con = duckdb.connect()
        raw = con.execute(f"SELECT topic, \"partition\", \"offset\", value, \"timestamp\" "
                          f"FROM '{_dir(sf)}/loan_messages.parquet'").fetchall()
        rows_per_day = Counter(r[4].astimezone(timezone.utc).date() for r in raw)
        recs = {}
        for t, p, o, v, ts in raw:
            recs[(t, p, o)] = (v, ts)
        table = []
        for (t, p, o), (v, ts) in recs.items():
            id_, debt, mix, cards, interest, corrupt = _decode(v)
            empty = v is None or len(v) == 0
            malformed = corrupt and not empty and _decode(v) == (None,) * 5 + (True,) and not _is_object(v)
            lf, why = _leaf(debt, mix, cards, interest)
            if empty:
                why = "empty_payload"
            elif malformed:
                why = "malformed"
            table.append(dict(partition=p, offset=o, day=ts.astimezone(timezone.utc).date(), ID=id_,
                              mix=mix, leaf=lf, cls=CLASS.get(lf), reason=None if lf else why,
                              corrupt=corrupt, empty=empty, malformed=malformed,
                              rate={"L2": 0.05, "L3": 0.075, "L4": 0.075, "L7": 0.075}.get(lf)))
        out[sf] = (table, rows_per_day)
    return out


def _is_object(v):
    import json
    try:
        return isinstance(json.loads(bytes(v).decode("utf-8")), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("sf", SETS)
def test_credit_decision_and_rejects(spark, model, sf):
    table, _ = model[sf]
    got = {(r["partition"], r["offset"]): r for r in topic.credit_decision(spark, _dir(sf)).collect()}
    assert len(got) == len(table)
    for m in table:
        g = got[(m["partition"], m["offset"])]
        assert (g["leaf"], g["credit_class"], g["offered_rate"]) == (m["leaf"], m["cls"], m["rate"])
    rej = {(r["partition"], r["offset"]): r["reason"] for r in topic.message_rejects(spark, _dir(sf)).collect()}
    assert rej == {(m["partition"], m["offset"]): m["reason"] for m in table if m["leaf"] is None}


@pytest.mark.parametrize("sf", SETS)
def test_daily_and_mix_reports(spark, model, sf):
    table, rows_per_day = model[sf]
    days = defaultdict(list)
    mixes = defaultdict(list)
    for m in table:
        days[m["day"]].append(m)
        mixes[m["mix"]].append(m)
    for r in topic.approval_rate_by_day(spark, _dir(sf)).collect():
        ms = days[r["day"]]
        approved = [m for m in ms if m["cls"] in ("Good", "Standard")]
        scored = [m for m in ms if m["leaf"]]
        assert (r["records"], r["scored"], r["approved"], r["rejected"]) == \
            (len(ms), len(scored), len(approved), len(ms) - len(scored))
        if approved:
            assert r["mean_offered_rate"] == pytest.approx(sum(m["rate"] for m in approved) / len(approved))
    assert {r["day"] for r in topic.approval_rate_by_day(spark, _dir(sf)).collect()} == set(days)
    got_mix = {r["credit_mix"]: r for r in topic.decisions_by_credit_mix(spark, _dir(sf)).collect()}
    assert set(got_mix) == set(mixes)
    for k, ms in mixes.items():
        assert got_mix[k]["records"] == len(ms)
        assert got_mix[k]["approved"] == sum(1 for m in ms if m["cls"] in ("Good", "Standard"))
    for r in topic.message_quality_by_day(spark, _dir(sf)).collect():
        ms = days[r["day"]]
        assert r["rows"] == rows_per_day[r["day"]]
        assert (r["records"], r["empty_payloads"], r["malformed"], r["corrupt"]) == (
            len(ms), sum(m["empty"] for m in ms), sum(m["malformed"] for m in ms), sum(m["corrupt"] for m in ms))


@pytest.mark.parametrize("sf", SETS)
def test_leaf_counts(spark, model, sf):
    table, _ = model[sf]
    want = Counter(m["leaf"] or "REJECT" for m in table)
    got = {r["leaf"]: r["records"] for r in topic.decision_leaf_counts(spark, _dir(sf)).collect()}
    assert got == {k: want.get(k, 0) for k in got}
