"""Class periods, the loan book, stability, recovery of lost records, alerts and the
live service, each against a plain computation over the same records."""

import json
import math
import os
import random
from calendar import monthrange
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from creditflow.operators.class_history import class_periods
from creditflow.operators.loan_book import in_force_by_day
from creditflow.plans import jobs, stored, topic

from conftest import rows_of

TOPIC = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _dir(sf="odd"):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def test_class_periods_of_a_hot_borrower(spark):
    """One borrower holds a third of the records, many at the same moment."""
    rng = random.Random(2)
    start = datetime(2026, 4, 1)
    rows = []
    for k in range(3000):
        name = "hot" if k % 3 == 0 else rng.choice([None, *[f"C{i}" for i in range(60)]])
        rows.append((name, start + timedelta(seconds=rng.randrange(0, 4000) * 5), k % 4, k,
                     [rng.choices(["Good", "Standard", "Poor"], [8, 1, 1])[0], str(k)]))
    df = spark.createDataFrame(rows, "ID string, proc_time timestamp, partition int, offset long, Decision array<string>")
    want = []
    for name in {r[0] for r in rows} - {None}:
        runs = []
        for _, at, _, _, decision in sorted((r for r in rows if r[0] == name), key=lambda r: r[1:4]):
            if not runs or runs[-1][0] != decision[0]:
                runs.append([decision[0], at, 0])
            runs[-1][2] += 1
        want += [(name, i + 1, c, at, runs[i + 1][1] if i + 1 < len(runs) else None, n) for i, (c, at, n) in enumerate(runs)]
    found = rows_of(class_periods(df), ["ID", "period_no", "credit_class", "valid_from", "valid_to", "applications"])
    assert sorted(found, key=str) == sorted(want, key=str)


def test_class_periods_with_quiet_times_and_without_ids(spark):
    """Made-up records: runs that go on over several minutes, with changes within a minute and between two."""
    schema = "ID string, proc_time timestamp, partition int, offset long, Decision array<string>"
    at = [datetime(2026, 4, 1) + timedelta(seconds=s) for s in (0, 1, 70, 200, 201, 202, 400, 9000, 9001)]
    rows = [("A", t, 0, i, [c, ""]) for i, (t, c) in enumerate(zip(at, "GGGGPGGGP"))]
    rows += [(None, at[0], 0, 20, ["G", ""]), ("", at[1], 0, 21, ["P", ""]), ("", at[1], 1, 21, ["P", ""])]
    found = rows_of(class_periods(spark.createDataFrame(rows, schema)), ["ID", "period_no", "credit_class", "valid_from", "valid_to", "applications"])
    assert sorted(found, key=str) == sorted([
        ("", 1, "P", at[1], None, 2), ("A", 1, "G", at[0], at[4], 4), ("A", 2, "P", at[4], at[5], 1),
        ("A", 3, "G", at[5], at[8], 3), ("A", 4, "P", at[8], None, 1)], key=str)
    assert class_periods(spark.createDataFrame([], schema)).count() == 0


def test_class_periods_cover_all_decisions(spark):
    found = topic.borrower_class_history(spark, _dir())
    assert found.agg(F.sum("applications")).first()[0] == topic.scored_decisions(spark, _dir()).where("ID is not null").count()


def _three_months_on(day: date) -> date:
    year, month = day.year + (day.month + 2) // 12, (day.month + 2) % 12 + 1
    return date(year, month, min(day.day, monthrange(year, month)[1]))


@pytest.mark.parametrize("days", [["2025-11-30", "2025-11-29", "2026-02-28", "2026-08-01"], []])
def test_loan_book_day_by_day(spark, days):
    """Month ends, a gap without contracts, and days on which none starts."""
    terms = [(datetime.fromisoformat(d) + timedelta(hours=23), rate) for d in days for rate in (0.05, 0.075)]
    found = in_force_by_day(spark.createDataFrame(terms, "proc_time timestamp, offered_rate double")).collect()
    want = {}
    day = date(2025, 11, 1)
    while day < date(2026, 12, 31):
        rates = [r for at, r in terms if at.date() <= day < _three_months_on(at.date())]
        if rates:
            want[day] = (sum(at.date() == day for at, _ in terms), len(rates), 1000 * len(rates), sum(rates) / len(rates))
        day += timedelta(days=1)
    assert {r.day: tuple(r)[1:4] for r in found} == {d: w[:3] for d, w in want.items()}
    assert all(math.isclose(r.mean_rate, want[r.day][3], rel_tol=1e-12) for r in found)


def test_loan_book_starts_every_contract_once(spark):
    book = stored.contracts_in_force_by_day(spark, _dir())
    assert book.agg(F.sum("started")).first()[0] == stored.contract_rows(spark, _dir()).count()


def test_stability_equals_plain_calculation(spark):
    def groups(r):
        debt, cards, rate = r["Outstanding_Debt"], r["Num_Credit_Card"], r["Interest_Rate"]
        return {"Outstanding_Debt": None if debt is None else debt <= 1494.26,
                "Credit_Mix": r["Credit_Mix"] if r["Credit_Mix"] in ("Bad", "Standard") else "other",
                "Num_Credit_Card": None if cards is None else (cards > 5) + (cards > 7),
                "Interest_Rate": None if rate is None else (rate > 14) + (rate > 20)}

    base, months = defaultdict(Counter), defaultdict(Counter)
    for r in stored.decision_log_dedup(spark, _dir()).collect():
        for field, group in groups(r).items():
            base[field][group] += 1
    for r in topic.scored_decisions(spark, _dir()).collect():
        for field, group in groups(r).items():
            months[r["proc_time"].date().replace(day=1), field][group] += 1
    found = stored.application_stability_by_month(spark, _dir()).collect()
    assert {(r.month, r.field) for r in found} == set(months)
    for r in found:
        now, then, total = months[r.month, r.field], base[r.field], 0.0
        for group in set(now) | set(then):
            q, p = (max(c[group] / sum(c.values()), 0.0001) for c in (now, then))
            total += (q - p) * math.log(q / p)
        assert r.records == sum(now.values()) and math.isclose(r.stability_index, total, abs_tol=1e-9)


def test_repair_appends_what_is_missing_once(spark, tmp_path):
    folder = f"{tmp_path}/log"
    keys = ["proc_time", "ID", "Outstanding_Debt", "Credit_Mix", "Num_Credit_Card", "Interest_Rate"]
    scored = topic.scored_decisions(spark, _dir())
    scored.where("offset % 3 = 0").select(*keys, "Decision").write.parquet(folder)
    held = {r for r in rows_of(spark.read.parquet(folder), keys)}
    found = jobs.repair_decision_log(spark, _dir(), folder, f"{tmp_path}/job")
    want = Counter(r for r in rows_of(scored, keys) if r not in held)
    assert want and Counter(rows_of(found, keys)) == want
    size = spark.read.parquet(folder).count()
    assert jobs.repair_decision_log(spark, _dir(), folder, f"{tmp_path}/job").count() == 0
    assert spark.read.parquet(folder).count() == size


# Payloads made up for the test: (payload, the fields read from it, or None where it stays rejected).
LENIENT = [
    ('{"id":"a","OUTSTANDING_debt":" 10.5 ","Credit_Mix":"Good","Num_Credit_Card":"3","Interest_Rate":12.0}', ("a", 10.5, "Good", 3, 12)),
    ('{"ID":7,"Outstanding_Debt":NaN,"Credit_Mix":" Bad","Num_Credit_Card":2.5,"Interest_Rate":"1.2e1"}', ("7", math.nan, " Bad", None, 12)),
    ('{"ID":"a","Outstanding_Debt":"5","Num_Credit_Card":1,"num_credit_card":1}', None),
    ('{"ID":"a","Outstanding_Debt":"5","x":1,"x":2,"Num_Credit_Card":1}', ("a", 5.0, None, 1, None)),
    ('{"ID":"a","Outstanding_Debt":"NaN","Num_Credit_Card":1}', None),
    ('{"ID":"a","Outstanding_Debt":"1 2","Num_Credit_Card":1}', None),
    ('{"ID":"a","Outstanding_Debt":1,"Num_Credit_Card":3000000000.0}', None),
    ('{"ID":"a","Outstanding_Debt":"1","Num_Credit_Card":1} junk', None),
    ("{'ID':'a','Outstanding_Debt':1,'Num_Credit_Card':'1'}", None), ("", None), (None, None), ("[]", None), ("  ", None),
]


def test_lenient_reading(spark, tmp_path):
    rows = [(None, None if p is None else p.encode(), "t", 0, i, datetime(2026, 4, 1), 0) for i, (p, _) in enumerate(LENIENT)]
    spark.createDataFrame(rows, TOPIC).write.parquet(f"{tmp_path}/loan_messages.parquet")
    for _ in range(2):  # a second run adds nothing
        found = jobs.reprocess_rejected_messages(spark, str(tmp_path), job_dir=f"{tmp_path}/job").orderBy("offset").collect()
        assert [r.offset for r in found] == [i for i, (_, fields) in enumerate(LENIENT) if fields]
        for r in found:
            assert str(tuple(r)[3:8]) == str(LENIENT[r.offset][1])
        left = spark.read.parquet(f"{tmp_path}/job/rejects")
        assert {r.offset for r in left.collect()} == {i for i, (_, fields) in enumerate(LENIENT) if not fields}
        assert spark.read.parquet(f"{tmp_path}/job/decisions").count() == len(found)


def test_recovered_and_remaining_are_the_rejects(spark, tmp_path):
    found = jobs.reprocess_rejected_messages(spark, _dir(), job_dir=str(tmp_path))
    left = spark.read.parquet(f"{tmp_path}/rejects")
    rejects = topic.message_rejects(spark, _dir())
    assert found.count() and found.count() + left.count() == rejects.count()
    assert Counter(rows_of(left, rejects.columns)) <= Counter(rows_of(rejects, rejects.columns))


def _applications(seed):
    """Made-up refused and approved applications of a few borrowers within an hour, on two topics."""
    rng = random.Random(seed)
    rows = []
    for k in range(500):
        fields = {"ID": rng.choice(["A", "B", None]), "Outstanding_Debt": rng.choice([2000.5, math.nan, 10]), "Credit_Mix": "Bad",
                  "Num_Credit_Card": rng.choice([None, 1]), "Interest_Rate": 30}
        at = datetime(2026, 4, 1) + timedelta(seconds=rng.choice([0, 600, 1200, rng.randrange(40_000)]), microseconds=rng.choice([0, 1]))
        rows.append((None, json.dumps(fields).encode(), rng.choice("tu"), k % 2, k, at, 0))
    return rows, rng
