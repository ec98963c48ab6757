"""Topic-log decoding and reports: the Spark jobs against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import math

import plain_python as pp
from compare import rows_equal

from tickline.plans import feed
from tickline.streaming import archive

SPLIT = ("topic1", "topic2", "topic3")
STRINGS = ("id", "asset_rank", "symbol", "name", "explorer")


def _log(spark, folder):
    return spark.read.parquet(f"{folder}/feed_log.parquet").collect()


def _ticks(rows):
    return [r for r in rows if r.topic not in SPLIT]


def _archive_row(value):
    obj = pp.decode_object(bytes(value) if value is not None else None)
    out = [pp.typed_field(obj, "timestamp", "long")]
    out += [pp.typed_field(obj, k, "string") for k in ("id", "asset_rank", "symbol", "name")]
    out += [pp.typed_field(obj, k, "double") for k in pp.NUMERIC]
    out.append(pp.typed_field(obj, "explorer", "string"))
    return tuple(out)


def test_archive_ticks_decode_every_message(spark, folder):
    want = [_archive_row(r.value) for r in _ticks(_log(spark, folder))]
    got = [tuple(r) for r in archive.archive_ticks(spark, folder).collect()]
    rows_equal(got, want)


def test_exactly_once_archive_has_one_row_per_position(spark, folder):
    msgs = _ticks(_log(spark, folder))
    want = [(r.topic, r.partition, r.offset, *_archive_row(r.value)) for r in msgs]
    got = [tuple(r) for r in archive.archive_ticks_exactly_once(spark, folder).collect()]
    rows_equal(got, want)


def test_corrupt_messages(spark, folder):
    want = set()
    for r in _ticks(_log(spark, folder)):
        v = None if r.value is None else bytes(r.value)
        if not v:
            want.add((r.topic, r.partition, r.offset, "empty"))
        elif pp.decode_object(v) is None:
            want.add((r.topic, r.partition, r.offset, "malformed"))
    got = {tuple(r) for r in feed.feed_corrupt_messages(spark, folder).collect()}
    assert got == want


def test_late_ticks(spark, folder):
    want = set()
    for r in _ticks(_log(spark, folder)):
        event = _archive_row(r.value)[0]
        if event is None:
            continue
        log_ms = (r.timestamp.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
        log_ms = log_ms // dt.timedelta(milliseconds=1)
        if log_ms - event > 120_000:
            want.add((r.topic, r.partition, r.offset, event, log_ms - event))
    got = {tuple(r) for r in feed.late_feed_ticks(spark, folder).collect()}
    assert got == want


def test_legacy_archives(spark, folder):
    topic1 = [r for r in _log(spark, folder) if r.topic == "topic1"]
    mapped, literal = [], []
    for r in topic1:
        obj = pp.decode_object(None if r.value is None else bytes(r.value))
        s = {k: pp.typed_field(obj, k, "string") for k in ("timestamp", "id", "rank", "symbol", "name", "explorer")}
        nums = [pp.number_value(pp.typed_field(obj, k, "string")) if obj and pp.is_number(obj.get(k))
                else pp.number_value(obj.get(k)) if obj and isinstance(obj.get(k), str) else None
                for k in pp.NUMERIC]
        mapped.append((s["timestamp"], s["id"], s["rank"], s["symbol"], s["name"], *nums, s["explorer"]))
        lit = [pp.typed_field(obj, k, "string") for k in ("timestamp", "asset_id", "asset_rank", "symbol", "name")]
        lit += [pp.typed_field(obj, k, "double") for k in ("supply", "max_supply", "market_cap_usd",
                                                           "volume_usd_24hr", "price_usd", "change_percent_24hr",
                                                           "vwap_24hr")]
        lit.append(pp.typed_field(obj, "explorer", "string"))
        literal.append(tuple(lit))
    rows_equal([tuple(r) for r in archive.archive_legacy_ticks(spark, folder).collect()], mapped)
    rows_equal([tuple(r) for r in archive.archive_legacy_unmapped(spark, folder).collect()], literal)


def test_reconciliation(spark, folder):
    def day(ms):
        return dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)

    counts: dict = {}
    for r in _ticks(_log(spark, folder)):
        row = _archive_row(r.value)
        if row[0] is not None and row[1] is not None:
            counts.setdefault((row[1], day(row[0])), [0, 0])[0] += 1
    for r in spark.read.parquet(f"{folder}/tick_archive.parquet").select("id", "timestamp").collect():
        if r.id is not None and r.timestamp is not None:
            counts.setdefault((r.id, day(r.timestamp)), [0, 0])[1] += 1
    want = {(k[0], k[1], f, a, a - f) for k, (f, a) in counts.items()}
    got = {tuple(r) for r in feed.archive_feed_reconciliation(spark, folder).collect()}
    assert got == want


def test_number_texts_in_string_fields_are_json_text(spark):
    # made-up messages for the test: a bare number in a text field, a quoted number in a number field
    msgs = spark.createDataFrame(
        [("a", 0, 1, b'{"id": "x", "asset_rank": 5, "priceUsd": "1.5", "timestamp": 1.5}')],
        "topic string, partition int, offset long, value binary",
    )
    from tickline.operators.decode import decode_ticks

    row = decode_ticks(msgs).collect()[0]
    assert row.asset_rank == "5" and row.priceUsd is None and row.timestamp is None and row.id == "x"
    assert not math.isnan(row.supply or 0.0)
