"""Single-asset responses: the Spark jobs against the plain-Python rules."""

from __future__ import annotations

import json
import math

import plain_python as pp
from compare import rows_equal

from tickline.operators import stats
from tickline.plans import responses


def _expected(spark, folder):
    raw = spark.read.parquet(f"{folder}/asset_responses.parquet").collect()
    return raw, {r.request_id: (r, *pp.asset_response(r.status, r.body)) for r in raw}


def _same_json(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same_json(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same_json(x, y) for x, y in zip(a, b))
    if pp.is_number(a) and pp.is_number(b):
        return a == b or math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_rejections_match_rules(spark, folder):
    _, expected = _expected(spark, folder)
    want = {k: (v[0].asset, v[1]) for k, v in expected.items() if v[1] is not None}
    got = {r.request_id: (r.asset, r.reason) for r in responses.rejected_asset_responses(spark, folder).collect()}
    assert got == want


def test_accepted_and_rejected_partition_requests(spark, folder):
    raw, _ = _expected(spark, folder)
    acc = [r.request_id for r in responses.ingest_asset_responses(spark, folder).select("request_id").collect()]
    rej = [r.request_id for r in responses.rejected_asset_responses(spark, folder).select("request_id").collect()]
    assert sorted(acc + rej) == sorted(r.request_id for r in raw)


def test_messages_match_rules(spark, folder):
    _, expected = _expected(spark, folder)
    got = {r.request_id: (r.topic, json.loads(bytes(r.value).decode("utf-8")))
           for r in responses.ingest_asset_responses(spark, folder).collect()}
    want = {k: (v[0].asset, pp.tick_message(v[2], v[3])) for k, v in expected.items() if v[1] is None}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k][0] != want[k][0] or not _same_json(got[k][1], want[k][1])]
    assert not bad, [(got[k], want[k]) for k in bad[:2]]


def test_response_ticks_match_rules(spark, folder):
    _, expected = _expected(spark, folder)
    cols = ["timestamp", "id", "asset_rank", "symbol", "name", *pp.NUMERIC, "explorer"]
    want = []
    for k, (row, reason, data, ts) in expected.items():
        if reason is None:
            t = pp.response_tick(data, ts)
            want.append((k, row.asset, *[t[c] for c in cols]))
    got = responses.response_ticks(spark, folder).collect()
    rows_equal([tuple(r) for r in got], want)


def test_rejection_summary_counts(spark, folder):
    raw, expected = _expected(spark, folder)
    want: dict = {}
    for row, reason, _, _ in expected.values():
        if reason is not None:
            key = (row.asset, row.fetched_at.astimezone(__import__("datetime").timezone.utc).date(), reason)
            want[key] = want.get(key, 0) + 1
    got = {(r.asset, r.day, r.reason): r.responses for r in responses.rejection_summary(spark, folder).collect()}
    assert got == want


def test_end_to_end_windows_are_batch_windows(spark, folder):
    ticks = responses.response_ticks(spark, folder).collect()
    groups: dict = {}
    for t in ticks:
        if t.timestamp is None:
            continue
        start = t.timestamp - t.timestamp % 120_000
        groups.setdefault((t.topic, start), []).append(t)
    got = responses.end_to_end_window_stats(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        start_ms = int(r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000)
        members = groups[(r.topic, start_ms)]
        prices = [m.priceUsd for m in members if m.priceUsd is not None]
        if prices:
            assert math.isclose(r.max_price_USD, max(prices))


def test_trailing_report_from_responses_uses_payload_id(spark, folder):
    ticks = responses.response_ticks(spark, folder)
    as_of = stats.latest_time(ticks)
    got = {r.id: r for r in responses.response_trailing_report(spark, folder).collect()}
    kept = [t for t in ticks.collect() if t.timestamp is not None and as_of - 900_000 <= t.timestamp <= as_of]
    assert set(got) == {t.id for t in kept}
