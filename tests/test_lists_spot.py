"""List and spot-price responses: the Spark jobs against the plain-Python rules."""

from __future__ import annotations

import json
import math

import plain_python as pp

from tickline.plans import lists, spot


def _raw(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def test_split_feed_and_rejections(spark, folder):
    raw = _raw(spark, folder, "list_responses")
    want_msgs, want_rej = set(), {}
    for r in raw:
        reason, env = pp.list_response(r.status, r.body)
        if reason is None:
            for topic, view in pp.split_views(env["data"][0]).items():
                want_msgs.add((r.request_id, topic, pp.canonical(view)))
        else:
            want_rej[r.request_id] = reason
    got_msgs = {(r.request_id, r.topic, pp.canonical(json.loads(bytes(r.value))))
                for r in lists.split_feed(spark, folder).collect()}
    got_rej = {r.request_id: r.reason for r in lists.rejected_list_responses(spark, folder).collect()}
    assert got_rej == want_rej
    assert got_msgs == want_msgs
    assert len(want_msgs) == 3 * (len(raw) - len(want_rej))


def test_quotes(spark, folder):
    raw = _raw(spark, folder, "list_responses")
    first, every = set(), set()
    for r in raw:
        env = pp.list_envelope(r.status, r.body)
        if env is None:
            continue
        ts = pp.json_int(env.get("timestamp"))
        if ts is None:
            continue
        for pos, e in enumerate(env["data"]):
            if isinstance(e, dict) and all(k in e for k in ("name", "symbol", "priceUsd")):
                q = (ts, pp.text_value(e["name"]), pp.text_value(e["symbol"]), pp.text_value(e["priceUsd"]))
                every.add((r.request_id, pos, *q))
                if pos == 0:
                    first.add((r.request_id, *q))
    assert {tuple(x) for x in lists.first_asset_quotes(spark, folder).collect()} == first
    assert {tuple(x) for x in lists.all_asset_quotes(spark, folder).collect()} == every


def test_list_snapshot_stats(spark, folder):
    raw = _raw(spark, folder, "list_responses")
    groups: dict = {}
    for r in raw:
        env = pp.list_envelope(r.status, r.body)
        if env is None:
            continue
        for e in env["data"]:
            if isinstance(e, dict):
                groups.setdefault(pp.text_value(e.get("id")), []).append(e)
    got = {r.id: r for r in lists.list_snapshot_stats(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, members in groups.items():
        prices = [p for p in (pp.number_value(m.get("priceUsd")) for m in members) if p is not None]
        vols = [v for v in (pp.number_value(m.get("volumeUsd24Hr")) for m in members) if v is not None]
        g = got[k]
        assert g.snapshots == len(members)
        assert (g.max_price is None) == (not prices)
        if prices:
            assert math.isclose(g.max_price, max(prices)) and math.isclose(g.average_price, sum(prices) / len(prices))
        if vols:
            assert math.isclose(g.total_volume, sum(vols))


def test_spot_payloads(spark, folder):
    raw = _raw(spark, folder, "spot_responses")
    want = {r.request_id: pp.spot_payload(r.status, r.body) for r in raw}
    got = {r.request_id: pp.canonical(json.loads(r.payload)) for r in spot.spot_payloads(spark, folder).collect()}
    assert got == {k: pp.canonical(v) for k, v in want.items()}


def test_spot_json_lines(spark, folder):
    raw = _raw(spark, folder, "spot_responses")
    want = {(r.request_id, i, pp.canonical(v)) for r in raw for i, v in pp.spot_lines(r.status, r.body)}
    got = {(r.request_id, r.line_no, pp.canonical(json.loads(r.json)))
           for r in spot.spot_json_lines(spark, folder).collect()}
    assert got == want


def test_spot_quotes(spark, folder):
    raw = _raw(spark, folder, "spot_responses")
    want = set()
    for r in raw:
        for i, v in pp.spot_lines(r.status, r.body):
            if isinstance(v, dict) and isinstance(v.get("data"), dict):
                d = v["data"]
                want.add((r.request_id, i, pp.text_value(d.get("base")), pp.text_value(d.get("currency")),
                          pp.number_value(d.get("amount"))))
    got = {(r.request_id, r.line_no, r.base, r.currency, r.amount) for r in spot.spot_quotes(spark, folder).collect()}
    assert got == want
