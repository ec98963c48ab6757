"""Property tests: generated bodies against the plain-Python rules, and encode/decode round trips.

All bodies and ticks here are generated for the tests.
"""

from __future__ import annotations

import json
import math

import plain_python as pp
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickline.operators import responses
from tickline.schemas import ASSET_RESPONSES

NUMBER_TEXTS = st.sampled_from(["1.5", "-2", "1e3", " 7 ", ".5", "5.", "1_000", "", "n/a", "0x10", "+3.25", "1e", "--1"])
VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False, width=32), NUMBER_TEXTS,
    st.text(max_size=5), st.just({"x": 1}), st.just([1, 2]),
)
TIMESTAMPS = st.one_of(
    st.integers(0, 2 * 10**12), st.integers(0, 2 * 10**12).map(str), st.just("17x"), st.just(1.5),
    st.none(), st.just(True), st.just(" 12 "),
)
KEYS = ("id", "rank", "symbol", "name") + pp.NUMERIC + ("explorer", "extra")


@st.composite
def bodies(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "text", "array", "trailing", "lines"]))
    data = {}
    for k in KEYS:
        if draw(st.booleans()) or k in ("rank", "priceUsd"):
            if draw(st.integers(0, 9)) == 0:
                continue
            data[k] = draw(VALUES) if k in pp.NUMERIC or k == "extra" else draw(st.one_of(st.none(), st.text(max_size=4)))
    env = {"data": data if draw(st.integers(0, 9)) else draw(VALUES)}
    if draw(st.integers(0, 9)):
        env["timestamp"] = draw(TIMESTAMPS)
    text = json.dumps(env)
    if kind == "text":
        return draw(st.sampled_from(["oops", "", "null", "{", '{"data": {}']))
    if kind == "array":
        return json.dumps([env])
    if kind == "trailing":
        return text + draw(st.sampled_from([" x", "]", ", 1", "}", " "]))
    if kind == "lines":
        return text + "\n" + text
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from([200, 200, 200, 404, None]), bodies()), min_size=40, max_size=80))
def test_generated_responses_follow_the_rules(spark, rows):
    df = spark.createDataFrame([(i, "a", s, b, None) for i, (s, b) in enumerate(rows)], ASSET_RESPONSES)
    classified = responses.classify_responses(df)
    got = {r.request_id: r.reason for r in classified.select("request_id", classified["_reason"].alias("reason"))
           .collect()}
    want = {i: pp.asset_response(s, b)[0] for i, (s, b) in enumerate(rows)}
    assert got == want
    msgs = {r.request_id: json.loads(r.value) for r in responses.tick_messages(classified).collect()}
    for i, (s, b) in enumerate(rows):
        reason, data, ts = pp.asset_response(s, b)
        if reason is None:
            expected = pp.tick_message(data, ts)
            assert msgs[i].keys() == expected.keys()
            for k, v in expected.items():
                g = msgs[i][k]
                assert g == v or (isinstance(v, float) and math.isclose(g, v, rel_tol=1e-6)), (k, g, v)


TICKS = st.tuples(
    st.one_of(st.none(), st.integers(-(2**62), 2**62)),
    *[st.one_of(st.none(), st.text(max_size=6)) for _ in range(4)],
    *[st.one_of(st.none(), st.floats(allow_infinity=False)) for _ in range(7)],
    st.one_of(st.none(), st.text(max_size=6)),
)
