"""The payload decoder against the independent Python decoder on generated
payloads (made up for the test), odd types and broken text included."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from creditflow.functions.json_codec import with_decoded_application
from test_topic_laws import _decode

MISSING = object()
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
small_ints = st.integers(-3_000_000_000, 3_000_000_000)
debts = st.one_of(st.integers(-10**6, 10**6).map(lambda c: c / 100), st.integers(-10**9, 10**9),
                  st.sampled_from([float("nan"), float("inf"), 1494.26, 1494.25]))
string_field = st.one_of(text, st.integers(-999, 999), st.booleans(), st.none(), st.just(MISSING))
debt_field = st.one_of(debts, debts.map(str), st.none(), st.booleans(), st.just(MISSING))
int_field = st.one_of(small_ints, st.integers(-50, 50).map(float), debts, small_ints.map(str),
                      st.none(), st.booleans(), st.just(MISSING))
objects = st.fixed_dictionaries({"ID": string_field, "Outstanding_Debt": debt_field, "Credit_Mix": string_field,
                                 "Num_Credit_Card": int_field, "Interest_Rate": int_field,
                                 "Extra": st.one_of(st.just(MISSING), text)})


def _payload(obj, broken):
    body = json.dumps({k: v for k, v in obj.items() if v is not MISSING}, allow_nan=True)
    if broken == "cut":
        return body[: max(1, len(body) // 2)]
    if broken == "lower":
        return body.replace('"Credit_Mix"', '"credit_mix"')
    return body


@settings(max_examples=40, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(objects, st.sampled_from(["", "", "", "cut", "lower"])), min_size=1, max_size=30))
def test_decoder_matches_independent_model(spark, cases):
    payloads = [_payload(o, b).encode("utf-8") for o, b in cases] + [b"", b"[]", b"null"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary")
    got = {r["i"]: r["d"] for r in with_decoded_application(df, "value", "d").collect()}
    for i, p in enumerate(payloads):
        e = _decode(p)
        d = got[i]
        debt = d["Outstanding_Debt"]
        assert (debt is None) == (e[1] is None), p
        if debt is not None:
            assert (math.isnan(debt) and math.isnan(e[1])) or debt == e[1], p
        assert (d["ID"], d["Credit_Mix"], d["Num_Credit_Card"], d["Interest_Rate"], d["corrupt"]) == \
            (e[0], e[2], e[3], e[4], e[5]), p
