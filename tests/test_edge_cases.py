"""Hand-written edge cases on small made-up rows (all bodies here are invented for the tests)."""

from __future__ import annotations

import json

import pytest

from tickline.operators import lists, responses, spot, stats
from tickline.operators.decode import decode_legacy, union_ticks
from tickline.schemas import ARCHIVE_TICK, ASSET_RESPONSES, FEED_LOG, LIST_RESPONSES

T0 = 1704067200000


def _ticks(spark, rows):
    full = [(t, i, "1", "S", "N", None, None, None, v, p, None, None, None) for t, i, p, v in rows]
    return spark.createDataFrame(full, ARCHIVE_TICK)


def _asset(**over):
    data = {"id": "alpha", "rank": "1", "symbol": "ALP", "name": "Alpha", "supply": "1000", "maxSupply": None,
            "marketCapUsd": "10500", "volumeUsd24Hr": "250", "priceUsd": "10.5", "changePercent24Hr": "-1.25",
            "vwap24Hr": "10.25", "explorer": "https://example.org/alpha"}
    for k, v in over.items():
        if v is ...:
            data.pop(k)
        else:
            data[k] = v
    return data


def _responses(spark, bodies, asset="alpha", status=200):
    rows = [(i, asset, status, b if isinstance(b, str) or b is None else json.dumps(b), None)
            for i, b in enumerate(bodies)]
    return responses.classify_responses(spark.createDataFrame(rows, ASSET_RESPONSES))


def _reasons(classified):
    return [r.reason for r in classified.orderBy("request_id").select(
        classified["_reason"].alias("reason")).collect()]


def test_window_edges(spark):
    df = _ticks(spark, [(T0, "a", 1.0, 1.0), (T0 + 119_999, "a", 2.0, 1.0), (T0 + 120_000, "a", 3.0, 1.0)])
    rows = sorted(stats.window_stats(df).collect(), key=lambda r: r.window_start)
    assert [r.total_volume_USD for r in rows] == [2.0, 1.0]


def test_epoch_units(spark):
    df = _ticks(spark, [(T0, "a", 1.0, 1.0), (T0 + 5_000, "a", 2.0, 1.0), (T0 + 10_000, "a", 3.0, 1.0)])
    assert stats.window_stats(df).count() == 1
    assert stats.window_stats(df, epoch_unit="s").count() == 3


def test_trailing_range_bounds_are_inclusive(spark):
    df = _ticks(spark, [(T0 + o, "a", 1.0, 1.0) for o in (-900_001, -900_000, 0, 1)] + [(None, "a", 1.0, 1.0)])
    kept = sorted(r.timestamp - T0 for r in stats.trailing_range(df, 900_000, T0).collect())
    assert kept == [-900_000, 0]


def test_measures_skip_nulls_and_nan_propagates(spark):
    df = _ticks(spark, [(T0, "a", 10.0, 100.0), (T0, "a", 20.0, 100.0), (T0, "a", None, 100.0),
                        (T0, "n", float("nan"), 1.0), (T0, "n", 1.0, None), (T0, None, None, None)])
    got = {r.id: r for r in stats.asset_stats(df).collect()}
    assert (got["a"].average_price, got["a"].max_price, got["a"].total_volume) == (15.0, 20.0, 300.0)
    assert got["n"].average_price != got["n"].average_price and got["n"].max_price != got["n"].max_price
    assert got[None].average_price is None and got[None].total_volume is None


def test_union_keeps_duplicates(spark):
    df = _ticks(spark, [(T0, "a", 1.0, 1.0)])
    assert union_ticks(df, df).count() == 2


def test_backfill_row_on_a_quarter_hour_serves_two_reports(spark):
    df = _ticks(spark, [(900_000 * 2_000_000, "a", 1.0, 1.0), (900_000 * 2_000_000 + 1, "a", 3.0, 1.0)])
    got = sorted((r.as_of, r.average_price) for r in stats.backfill_trailing_reports(df).collect())
    base = 900_000 * 2_000_000
    assert got == [(base, 1.0), (base + 900_000, 2.0)]


def test_topic_is_the_requested_asset(spark):
    c = _responses(spark, [{"data": _asset(id="other"), "timestamp": T0}], asset="Alpha ")
    msg = responses.tick_messages(c).collect()[0]
    assert msg.topic == "Alpha " and json.loads(msg.value)["id"] == "other"


def test_rank_null_is_accepted_and_absent_is_refused(spark):
    c = _responses(spark, [{"data": _asset(rank=None), "timestamp": T0}, {"data": _asset(rank=...), "timestamp": T0}])
    assert _reasons(c) == [None, "missing_field"]
    value = json.loads(responses.tick_messages(c).collect()[0].value)
    assert "rank" not in value and value["asset_rank"] is None and value["timestamp"] == T0


@pytest.mark.parametrize("price,reason,parsed", [
    (None, None, None), (..., None, None), ("1e3", None, 1000.0), (7, None, 7.0), ("  2.5 ", None, 2.5),
    ("1_000", "bad_number", None), ("", "bad_number", None), ("n/a", "bad_number", None),
    (True, "bad_number", None), ({"v": 1}, "bad_number", None),
])
def test_number_texts(spark, price, reason, parsed):
    c = _responses(spark, [{"data": _asset(priceUsd=price), "timestamp": T0}])
    assert _reasons(c) == [reason]
    if reason is None:
        tick = responses.response_ticks(c).collect()[0]
        assert tick.priceUsd == parsed
        value = json.loads(responses.tick_messages(c).collect()[0].value)
        assert ("priceUsd" in value) == (price is not ...)


@pytest.mark.parametrize("body,reason", [
    ({"data": _asset(), "timestamp": str(T0)}, None),
    ({"data": _asset(), "timestamp": T0 + 0.5}, "bad_envelope"),
    ({"data": _asset(), "timestamp": None}, "bad_envelope"),
    ({"data": _asset()}, "bad_envelope"),
    ({"data": None, "timestamp": T0}, "bad_envelope"),
    ({"data": [_asset()], "timestamp": T0}, "bad_envelope"),
    ("oops", "bad_envelope"),
    (json.dumps({"data": _asset(), "timestamp": T0}) + " trailing", "bad_envelope"),
    (json.dumps({"data": _asset(), "timestamp": T0}) + "\n" + json.dumps({"data": _asset(), "timestamp": T0}),
     "bad_envelope"),
    (None, "bad_envelope"),
])
def test_envelopes(spark, body, reason):
    assert _reasons(_responses(spark, [body])) == [reason]


def test_status_reasons_and_independent_judgement(spark):
    good = json.dumps({"data": _asset(), "timestamp": T0})
    rows = [(1, "a", 200, good, None), (2, "a", 200, "oops", None), (3, "a", 200, good, None),
            (4, "a", None, None, None), (5, "a", 429, good, None)]
    c = responses.classify_responses(spark.createDataFrame(rows, ASSET_RESPONSES))
    assert _reasons(c) == [None, "bad_envelope", None, "request_failed", "http_status"]
    assert sorted(r.request_id for r in responses.tick_messages(c).collect()) == [1, 3]


def _lists(spark, bodies):
    rows = [(i, 200, b if isinstance(b, str) else json.dumps(b), None) for i, b in enumerate(bodies)]
    return lists.classify_lists(spark.createDataFrame(rows, LIST_RESPONSES))


def test_split_feed_first_asset_by_position(spark):
    body = {"data": [_asset(id="b", rank="2"), _asset(id="a"), _asset(id="c", extra={"x": 1})], "timestamp": T0}
    c = _lists(spark, [body, {"data": [], "timestamp": T0}, {"data": [_asset(maxSupply=...)], "timestamp": T0}])
    msgs = {r.topic: json.loads(r.value) for r in lists.split_feed(c).collect()}
    assert set(msgs) == {"topic1", "topic2", "topic3"}
    assert msgs["topic1"]["id"] == "b" and msgs["topic1"]["supply"] == "1000" and "timestamp" not in msgs["topic1"]
    assert set(msgs["topic2"]) == {"id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd"}
    assert msgs["topic2"]["maxSupply"] is None
    assert set(msgs["topic3"]) == {"id", "name", "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr"}
    assert {r.request_id: r.reason for r in lists.rejected_lists(c).collect()} == {1: "empty_list",
                                                                                  2: "missing_field"}


def test_all_quotes_skip_bad_elements_alone(spark):
    body = {"data": [_asset(), 5, {"name": "x"}, _asset(id="d", priceUsd=None)], "timestamp": T0}
    got = sorted((r.position, r.priceUsd) for r in lists.all_asset_quotes(_lists(spark, [body])).collect())
    assert got == [(0, "10.5"), (3, None)]


def test_legacy_literal_decoding_is_mostly_null(spark):
    value = json.dumps(_asset()).encode()
    msgs = spark.createDataFrame([("topic1", 0, 0, None, 0, None, value)], FEED_LOG)
    row = decode_legacy(msgs, map_fields=False).collect()[0].asDict()
    assert {k for k, v in row.items() if v is not None} == {"symbol", "name", "explorer"}
    mapped = decode_legacy(msgs).collect()[0]
    assert mapped.asset_id == "alpha" and mapped.price_usd == 10.5 and mapped.max_supply is None


def test_spot_payload_fallbacks(spark):
    bodies = [(500, '{"a":1}'), (200, None), (200, "oops"), (200, "null"), (200, "{}"), (200, "[]"), (200, '""'),
              (200, "0"), (200, "0.0"), (200, "false"), (None, '{"a":1}'), (200, ' {"b": 2}\n'),
              (200, '{"b": 2}\n{"b": 3}')]
    rows = [(i, s, b, None) for i, (s, b) in enumerate(bodies)]
    got = [json.loads(r.payload) for r in spot.spot_payloads(spark.createDataFrame(rows, LIST_RESPONSES))
           .orderBy("request_id").collect()]
    error = {"error": "Failed to fetch Bitcoin price."}
    assert got == [{"a": 1}] + [error] * 10 + [{"b": 2}, error]


def test_spot_json_lines(spark):
    body = '{"a": 1}\r\n\n{oops\r   \n0\n{"b": 2} x\n{"c": 3}\n'
    got = [(r.line_no, json.loads(r.json)) for r in spot.spot_json_lines(
        spark.createDataFrame([(1, 200, body, None)], LIST_RESPONSES)).orderBy("line_no").collect()]
    assert got == [(0, {"a": 1}), (4, 0), (6, {"c": 3})]


def test_corrupt_record_column_traces_undecodable_messages(spark):
    from tickline.operators.decode import decode_ticks

    # made-up messages for the test: one good, one truncated, one empty
    msgs = spark.createDataFrame(
        [("a", 0, 0, None, 0, None, b'{"id": "x"}'), ("a", 0, 1, None, 0, None, b'{"id": "x"'),
         ("a", 0, 2, None, 0, None, b"")], FEED_LOG)
    rows = decode_ticks(msgs, keep=("offset",), corrupt_column="_corrupt").orderBy("offset").collect()
    assert [(r.id, r._corrupt) for r in rows] == [("x", None), (None, '{"id": "x"'), (None, None)]


def test_response_scan_uses_the_schema_of_its_kind(spark, smoke_folder):
    from tickline.sources.tables import response_scan

    assert response_scan(spark, f"{smoke_folder}/list_responses.parquet", "list").columns == [
        "request_id", "status", "body", "fetched_at"]


def test_glued_objects_are_not_one_message(spark):
    from tickline.operators.decode import corrupt_messages, decode_ticks

    # made-up messages for the test: two objects back to back, one with a bare NaN, one nested
    values = [b'{"id": "a"}{"id": "b"}', b'{"id": "a"} \n {"id": "b"}', b'{"id": "n", "priceUsd": NaN}',
              b'{"id": "x", "extra": {"k": {"j": 1}}}']
    msgs = spark.createDataFrame([("t", 0, i, None, 0, None, v) for i, v in enumerate(values)], FEED_LOG)
    ids = [r.id for r in decode_ticks(msgs, keep=("offset",)).orderBy("offset").collect()]
    assert ids == [None, None, "n", "x"]
    assert sorted(r.offset for r in corrupt_messages(msgs).collect()) == [0, 1]
