"""The credit tree on hand-made rows: both sides of every threshold, each
NULL path, and the float32 boundary."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditflow.operators.decision import (LEAF_CLASS, decision_array, score,
                                           tree_row_function)
from creditflow.policy import DEFAULT_POLICY

SCHEMA = "case string, Outstanding_Debt float, Credit_Mix string, Num_Credit_Card int, Interest_Rate int"

GOLDEN = [
    ("g01", 1000.50, "Good", 3, None, "L2"),
    ("g02", 1000.0, "Bad", 1, 1, "L1"),
    ("g03", 1000.0, "Good", 5, 30, "L2"),
    ("g04", 1000.0, "Good", 6, 30, "L3"),
    ("g05", 1000.0, "Standard", 7, 20, "L4"),
    ("g06", 1000.0, "Standard", 8, 20, "L5"),
    ("g07", 1000.0, "Standard", 8, 21, "L6"),
    ("g08", 2000.0, "Bad", 10, 14, "L7"),
    ("g09", 2000.0, "Good", 0, 15, "L8"),
    ("g10", 1494.25, "Good", 3, 15, "L2"),
    ("g11", 1494.26, "Good", 3, 15, "L8"),
    ("g12", 1000.0, "_", 3, 10, "L2"),
    ("g13", 1000.0, "bad", 3, 10, "L2"),
    ("g14", 1000.0, None, 3, 30, "L2"),
    ("g15", 1000.0, "Bad", None, None, "L1"),
    ("g16", 1000.0, "Standard", None, 21, "L6"),
    ("g17", 2000.0, None, None, 14, "L7"),
    ("g18", float("nan"), "Good", 3, 15, "L8"),
    ("g19", -5.0, "Good", -1, -1, "L2"),
    ("g20", None, "Good", 3, 10, None),
    ("g21", 1000.0, "Good", None, 10, None),
    ("g22", 1000.0, "Standard", 3, None, None),
    ("g23", 1000.0, "Standard", None, 20, None),
    ("g24", 2000.0, "Good", 3, None, None),
    ("pad", 1000.0, " Standard", 9, 30, "L3"),
]


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame([g[:5] for g in GOLDEN], SCHEMA)
    out = score(df).withColumn("Decision", decision_array())
    return {r["case"]: r for r in out.collect()}


@pytest.mark.parametrize("case", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_leaf(golden, case):
    r = golden[case[0]]
    assert r["leaf"] == case[5]
    if case[5] is None:
        assert r["credit_class"] is None and r["Decision"] is None and r["offered_rate"] is None
    else:
        assert r["credit_class"] == LEAF_CLASS[case[5]]
        assert r["approved"] == (LEAF_CLASS[case[5]] in ("Good", "Standard"))


def test_decision_array_texts(golden):
    assert list(golden["g03"]["Decision"]) == ["Good", "0.05"]
    assert list(golden["g05"]["Decision"]) == ["Standard", "0.075"]
    assert list(golden["g02"]["Decision"]) == ["Poor", DEFAULT_POLICY.reason_diversified]
    assert golden["g09"]["reason"] == DEFAULT_POLICY.reason_interest_for_debt
    assert golden["g09"]["offered_rate"] is None
    assert golden["g03"]["offered_rate"] == 0.05


def test_plan_has_no_python(spark):
    df = spark.createDataFrame([g[:5] for g in GOLDEN], SCHEMA)
    plan = score(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def _model_leaf(debt, mix, cards, interest):
    """Independent statement of the rules as a lookup over conditions."""
    try:
        return _rules(debt, mix, cards, interest)
    except TypeError:
        return None


def _rules(debt, mix, cards, interest):
    f32 = float(debt)
    if math.isnan(f32) or f32 > 1494.26:
        return "L7" if interest <= 14 else "L8"
    if mix == "Bad":
        return "L1"
    if mix == "Standard":
        if interest >= 21:
            return "L6"
        return "L4" if cards <= 7 else "L5"
    return "L2" if cards <= 5 else "L3"


floats32 = st.one_of(st.none(), st.floats(width=32, allow_nan=True, allow_infinity=False),
                     st.sampled_from([1494.26, 1494.25, 1494.27]))
ints = st.one_of(st.none(), st.integers(-50, 60))
mixes = st.one_of(st.none(), st.sampled_from(["Bad", "Standard", "Good", "_", "bad", " Standard"]))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(floats32, mixes, ints, ints), min_size=1, max_size=40))
def test_tree_matches_independent_model(spark, rows):
    import numpy as np
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "i int, Outstanding_Debt float, Credit_Mix string, Num_Credit_Card int, Interest_Rate int")
    got = {r["i"]: r["leaf"] for r in score(df).select("i", "leaf").collect()}
    row_fn = tree_row_function()
    for i, (d, m, c, n) in enumerate(rows):
        d32 = None if d is None else float(np.float32(d))
        expected = None if d32 is None else _model_leaf(d32, m, c, n)
        assert got[i] == expected, (d32, m, c, n)
        if expected is not None:
            assert row_fn(d32, m, c, n)[0] == LEAF_CLASS[expected]


def test_custom_rates(spark):
    df = spark.createDataFrame([g[:5] for g in GOLDEN[:9]], SCHEMA)
    p = DEFAULT_POLICY.with_rates(0.07, 0.095)
    out = {r["case"]: r for r in score(df, p).withColumn("Decision", decision_array(p)).collect()}
    assert list(out["g03"]["Decision"]) == ["Good", "0.07"]
    assert list(out["g05"]["Decision"]) == ["Standard", "0.095"]
    assert out["g03"]["offered_rate"] == 0.07
