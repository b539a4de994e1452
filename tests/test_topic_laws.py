"""Topic jobs against brute-force Python over the same rows, and the laws
their results must satisfy (on the regular and the odd tables)."""

import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from creditflow.plans import stored, topic

SETS = ["sf0.01", "odd"]


def _dir(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


class Num(str):
    """A JSON number kept as its source text."""


def _decode(raw):
    """Independent decoder following the payload rules."""
    if raw is None or len(raw) == 0:
        return (None,) * 5 + (False,)
    try:
        obj = json.loads(bytes(raw).decode("utf-8"), parse_int=Num, parse_float=Num, parse_constant=Num)
    except ValueError:
        return (None,) * 5 + (True,)
    if not isinstance(obj, dict):
        return (None,) * 5 + (True,)
    bad = False

    def text(v):
        return v if isinstance(v, str) or v is None else json.dumps(v)

    debt = obj.get("Outstanding_Debt")
    if isinstance(debt, Num):
        debt = float(np.float32(float(debt)))
    elif debt is not None:
        bad, debt = True, None
    ints = []
    for k in ("Num_Credit_Card", "Interest_Rate"):
        v = obj.get(k)
        if isinstance(v, Num) and re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31:
            ints.append(int(v))
        elif v is None:
            ints.append(None)
        else:
            bad = True
            ints.append(None)
    return (text(obj.get("ID")), debt, text(obj.get("Credit_Mix")), ints[0], ints[1], bad)


def _messages(sf):
    con = duckdb.connect()
    return con.execute(f"SELECT DISTINCT topic, \"partition\", \"offset\", value, \"timestamp\" "
                       f"FROM '{_dir(sf)}/loan_messages.parquet'").fetchall()


@pytest.mark.parametrize("sf", SETS)
def test_json_decode_brute_force(spark, sf):
    expected = {(p, o): _decode(v) for _, p, o, v, _ in _messages(sf)}
    got = {(r["partition"], r["offset"]): r for r in topic.json_decode(spark, _dir(sf)).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        r = got[k]
        d = r["Outstanding_Debt"]
        same_debt = (d is None and e[1] is None) or (d is not None and e[1] is not None and (
            (math.isnan(d) and math.isnan(e[1])) or d == e[1]))
        assert same_debt, (k, d, e)
        assert (r["ID"], r["Credit_Mix"], r["Num_Credit_Card"], r["Interest_Rate"], r["corrupt"]) == \
            (e[0], e[2], e[3], e[4], e[5]), k


@pytest.mark.parametrize("sf", SETS)
def test_decisions_and_rejects_partition_records(spark, sf):
    d = {(r[0], r[1]) for r in topic.scored_decisions(spark, _dir(sf)).select("partition", "offset").collect()}
    rej = topic.message_rejects(spark, _dir(sf)).collect()
    r = {(x["partition"], x["offset"]) for x in rej}
    assert not d & r
    assert len(d) + len(r) == len({(p, o) for _, p, o, _, _ in _messages(sf)})
    assert {x["reason"] for x in rej} <= {"empty_payload", "malformed", "null_debt", "null_interest", "null_cards"}
    leaves = {x["leaf"]: x for x in topic.decision_leaf_counts(spark, _dir(sf)).collect()}
    assert len(leaves) == 9 and leaves["REJECT"]["records"] == len(r)
    assert sum(x["records"] for x in leaves.values()) == len(d) + len(r)
    assert abs(sum(x["share"] for x in leaves.values()) - 1) < 1e-9


@pytest.mark.parametrize("sf", SETS)
def test_daily_reports_laws(spark, sf):
    for row in topic.approval_rate_by_day(spark, _dir(sf)).collect():
        assert row["scored"] == row["approved"] + row["refused"]
        assert row["records"] == row["scored"] + row["rejected"]
    q = topic.message_quality_by_day(spark, _dir(sf)).collect()
    for row in q:
        assert row["scored"] + row["rejected"] == row["records"]
        assert row["copies"] == row["rows"] - row["records"]
    con = duckdb.connect()
    assert sum(r["rows"] for r in q) == con.execute(
        f"SELECT count(*) FROM '{_dir(sf)}/loan_messages.parquet'").fetchone()[0]


@pytest.fixture(scope="module")
def decisions(spark):
    return {sf: [r.asDict() for r in topic.scored_decisions(spark, _dir(sf)).collect()] for sf in SETS}


@pytest.mark.parametrize("sf", SETS)
def test_per_borrower_brute_force(spark, decisions, sf):
    by_id = defaultdict(list)
    for r in decisions[sf]:
        by_id[r["ID"]].append(r)

    def key(r):
        return (r["proc_time"], r["partition"], r["offset"])
    latest = {r["ID"]: r for r in topic.latest_decision_per_borrower(spark, _dir(sf)).collect()}
    summary = {r["ID"]: r for r in topic.borrower_decision_summary(spark, _dir(sf)).collect()}
    rta = {r["ID"]: r for r in topic.refused_then_approved(spark, _dir(sf)).collect()}
    assert latest.keys() == summary.keys() == by_id.keys() - {None}
    for i, rows in by_id.items():
        rows.sort(key=key)
        w = rows[-1]
        classes = [r["Decision"][0] for r in rows]
        if i is None:
            _check_refused_then_approved(rta, i, rows, classes)
            continue
        assert (latest[i]["offset"], latest[i]["partition"], latest[i]["applications"]) == \
            (w["offset"], w["partition"], len(rows))
        c = Counter(r["Decision"][0] for r in rows)
        s = summary[i]
        assert (s["good"], s["standard"], s["poor"]) == (c["Good"], c["Standard"], c["Poor"])
        assert s["first_time"] == rows[0]["proc_time"] and s["last_time"] == rows[-1]["proc_time"]
        _check_refused_then_approved(rta, i, rows, classes)


def _check_refused_then_approved(rta, i, rows, classes):
    if "Poor" in classes:
        first = classes.index("Poor")
        after = [j for j in range(first + 1, len(rows)) if classes[j] in ("Good", "Standard")]
        if after:
            a = after[0]
            t = rta[i]
            assert t["first_refusal"] == rows[first]["proc_time"]
            assert t["first_approval_after"] == rows[a]["proc_time"]
            assert t["refusals_before"] == classes[:a].count("Poor")
            assert t["wait_seconds"] == int((rows[a]["proc_time"] - rows[first]["proc_time"]).total_seconds() // 1)
            return
    assert i not in rta


@pytest.mark.parametrize("sf", SETS)
def test_top_and_heavy_hitters(spark, sf):
    recs = topic.json_decode(spark, _dir(sf)).where("ID is not null").select("ID").collect()
    counts = Counter(r["ID"] for r in recs)
    n = sum(counts.values())
    top = topic.top_borrowers_by_applications(spark, _dir(sf)).collect()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [(r["rank"], r["ID"], r["records"]) for r in top] == [(i + 1, k, v) for i, (k, v) in enumerate(ranked)]
    hh = {r["ID"]: r["records"] for r in topic.approx_top_borrowers(spark, _dir(sf)).collect()}
    assert "C000000007" in hh
    for k, v in counts.items():
        if v >= 0.01 * n:
            assert k in hh
        if v < 0.005 * n:
            assert k not in hh
    for k, v in hh.items():
        assert abs(v - counts[k]) <= 0.005 * n


@pytest.mark.parametrize("sf", SETS)
def test_approximations_within_bounds(spark, decisions, sf):
    from datetime import timezone
    recs = topic.json_decode(spark, _dir(sf)).join(
        topic.messages_table(spark, _dir(sf)).select("partition", "offset", "timestamp").distinct(),
        ["partition", "offset"]).where("ID is not null").collect()
    exact = defaultdict(set)
    for r in recs:
        exact[r["timestamp"].replace(tzinfo=timezone.utc).date() if r["timestamp"].tzinfo is None else r["timestamp"].date()].add(r["ID"])
    got = {r["day"]: r["borrowers"] for r in topic.approx_distinct_borrowers_by_day(spark, _dir(sf)).collect()}
    assert got.keys() == exact.keys()
    for d, ids in exact.items():
        assert abs(got[d] - len(ids)) <= 0.05 * len(ids)
    by_class = defaultdict(list)
    for r in decisions[sf]:
        d = float(r["Outstanding_Debt"])
        if not math.isnan(d):
            by_class[r["Decision"][0]].append(d)
    for row in topic.approx_debt_quantiles_by_class(spark, _dir(sf)).collect():
        vals = sorted(by_class[row["credit_class"]])
        assert row["records"] == len(vals)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals)


@pytest.mark.parametrize("sf", SETS)
def test_contract_laws(spark, sf):
    latest = {r["ID"] for r in stored.latest_contract(spark, _dir(sf)).collect()}
    rejects = {r["ID"] for r in stored.contract_rejects(spark, _dir(sf)).collect()}
    issued = {r["ID"]: r for r in stored.contract_rows(spark, _dir(sf)).collect()}
    assert rejects | set(issued) == latest and not rejects & set(issued)
    for r in issued.values():
        assert "null" not in r["contract_text"]
        assert "/" not in r["file_name"][len("umowy/"):]
    names = stored.join_names(spark, _dir(sf))
    approved = topic.filter_approved(spark, _dir(sf))
    assert names.count() == approved.count()


@pytest.mark.parametrize("sf", SETS)
def test_rejects_by_day_sum_to_rejects(spark, sf):
    per_day = topic.message_rejects_by_day(spark, _dir(sf)).collect()
    rejects = topic.message_rejects(spark, _dir(sf)).collect()
    assert sum(r["records"] for r in per_day) == len(rejects)
    assert Counter(r["reason"] for r in rejects) == Counter(
        {k: sum(r["records"] for r in per_day if r["reason"] == k) for k in {r["reason"] for r in per_day}})


def test_id_variants_fold_ascii_only(spark):
    from creditflow.operators.analytics import id_variants
    rows = [("c1",), ("C1",), (" C1",), ("ł1",), ("Ł1",), ("ł1",)]
    df = spark.createDataFrame(rows, "ID string")
    got = {r["normal_id"]: (r["variants"], r["records"], r["canonical_records"]) for r in id_variants(df).collect()}
    assert got == {"C1": (3, 3, 1)}


def test_results_do_not_depend_on_session_time_zone(spark):
    from creditflow.plans import stored as stored_plans
    d = _dir("odd")
    jobs_to_check = [topic.approval_rate_by_day, topic.message_quality_by_day,
                     stored_plans.format_timestamp, stored_plans.count_decisions_by_day]

    def snapshot():
        out = []
        for job in jobs_to_check:
            rows = []
            for r in job(spark, d).collect():
                rows.append(tuple(v.isoformat() if hasattr(v, "isoformat") else v
                                  for v in r))
            out.append(sorted(rows, key=repr))
        return out

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other


@pytest.mark.parametrize("open_end", [True, False])
def test_policy_in_force_equals_brute_force(spark, open_end):
    from datetime import datetime, timedelta

    from creditflow.operators.policy import policy_at
    start = datetime(2026, 3, 1)
    # Made-up policies: overlapping, with a gap, and with or without an open end.
    spans = [("A", 0, 50), ("B", 10, 30), ("C", 200, None if open_end else 300), ("D", 210, 215)]
    policies = [(c, start + timedelta(hours=a), None if b is None else start + timedelta(hours=b), 0.1, 0.2)
                for c, a, b in spans]
    times = [start + timedelta(hours=h) for h in [*range(-30, 330, 5), 5000]] + [None]
    rows = spark.createDataFrame([(t,) for t in times], "proc_time timestamp")
    table = spark.createDataFrame(policies, "policy_code string, valid_from timestamp, valid_to timestamp, "
                                            "rate_good double, rate_standard double")
    want = Counter()
    for t in times:
        held = [(p[1], p[0]) for p in policies if t and p[1] <= t and (p[2] is None or t < p[2])]
        want[(t, max(held)[1] if held else None)] += 1
    assert Counter((r["proc_time"], r["policy_code"]) for r in policy_at(rows, table).collect()) == want
    assert policy_at(rows, table.limit(0)).where("policy_code is null").count() == len(times)


@pytest.mark.parametrize("sf", SETS)
@pytest.mark.parametrize("bucket_seconds", [60, 86_400])
def test_reapplication_gaps_brute_force(spark, decisions, sf, bucket_seconds):
    from creditflow.operators.analytics import reapplication_gaps
    by_id = defaultdict(list)
    for r in decisions[sf]:
        if r["ID"] is not None:
            by_id[r["ID"]].append(r)
    want = Counter()
    for i, rows in by_id.items():
        rows.sort(key=lambda r: (r["proc_time"], r["partition"], r["offset"]))
        for a, b in zip(rows, rows[1:]):
            gap = int((b["proc_time"] - a["proc_time"]).total_seconds() // 1)
            want[(i, b["partition"], b["offset"], gap, a["Decision"][0], b["Decision"][0])] += 1
    got = Counter((r["ID"], r["partition"], r["offset"], r["gap_seconds"], r["previous_class"], r["credit_class"])
                  for r in reapplication_gaps(topic.scored_decisions(spark, _dir(sf)), bucket_seconds).collect())
    assert got == want
