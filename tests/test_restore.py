"""Restoring lost ticks, judging event times and merging by log position, on made-up messages."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tickline.operators.decode import decode_ticks
from tickline.operators.quality import market_share_by_day
from tickline.operators.restore import impossible_message_times
from tickline.operators.responses import classify_responses
from tickline.plans.restore import append_lost_ticks, restore_lost_ticks
from tickline.schemas import ARCHIVE_TICK, ASSET_RESPONSES, FEED_LOG
from tickline.session import run_dir
from tickline.streaming.archive import merge_positions, position_rows

LOGGED = datetime(2025, 4, 2, tzinfo=timezone.utc)
LOGGED_MS = int(LOGGED.timestamp()) * 1000


def messages(spark, values):
    rows = [("a", 0, k, LOGGED, 0, None, None if v is None else bytearray(v.encode())) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_LOG)


def tick(timestamp, **fields):
    return json.dumps({"id": "a", "timestamp": timestamp, **fields})


def test_lost_ticks_are_appended_once(spark):
    table = run_dir(spark, "test-history")
    log = messages(spark, [tick(1), tick(1), tick(2), tick(3, priceUsd=float("nan")), None, "oops", "{}"])
    decode_ticks(messages(spark, [tick(1), tick(3, priceUsd=float("nan")), tick(9)])).write.parquet(table)
    assert sorted(r.timestamp for r in append_lost_ticks(log, table).collect()) == [1, 2]
    assert append_lost_ticks(log, table).count() == 0
    assert sorted(r.timestamp for r in spark.read.parquet(table).collect()) == [1, 1, 2, 3, 9]


def test_no_tick_of_the_tables_is_lost_once_restored(spark, folder):
    from tickline.plans.history import history
    from tickline.plans.restore import REPLAY_LOG
    from tickline.sources.log import topic_source

    table = run_dir(spark, "test-history")
    history(spark, folder).write.parquet(table)
    log = topic_source(spark, folder, REPLAY_LOG, streaming=False)
    assert append_lost_ticks(log, table).count() == restore_lost_ticks(spark, folder).count() > 0
    assert append_lost_ticks(log, table).count() == 0


def test_impossible_event_times(spark):
    times = [-1, LOGGED_MS * 1_000_000, LOGGED_MS // 1000, LOGGED_MS + 120_000, LOGGED_MS + 120_001, None, 10**30]
    found = impossible_message_times(messages(spark, [tick(t) for t in times] + ["oops"]), "log")
    assert sorted((r.offset, r.reason) for r in found.collect()) == [(0, "out_of_range"), (1, "out_of_range"), (2, "seconds"), (4, "ahead")]


def test_quoted_numbers_give_null_and_bare_nan_stays(spark):
    texts = ['{"priceUsd": "NaN", "supply": NaN}', '{"priceUsd" : "Infinity", "supply": 2}', '{"priceUsd": "1", "supply": 1.5}']
    rows = decode_ticks(messages(spark, texts)).select("priceUsd", F.col("supply").cast("string")).collect()
    assert [tuple(r) for r in rows] == [(None, "NaN"), (None, "2.0"), (None, "1.5")]


@pytest.mark.parametrize("timestamp, accepted", [
    ("1745000000000", True), ('"1745000000000"', True), ("1745000000000.0", False), ("1.745e12", False), ('"1745000000000.0"', False)])
def test_envelope_timestamps_are_integers(spark, timestamp, accepted):
    body = '{"data": {"rank": "1", "timestamp": 1.5}, "timestamp": %s}' % timestamp
    row = classify_responses(spark.createDataFrame([(1, "a", 200, body, LOGGED)], ASSET_RESPONSES)).first()
    assert (row["_reason"] is None) == accepted


def test_position_merge_over_many_topics_adds_each_position_once(spark):
    table = run_dir(spark, "test-positions")
    columns = ["topic", "partition", F.col("id").alias("offset"), F.lit(LOGGED).alias("timestamp"), F.lit(0).alias("timestampType"),
               F.lit(None).cast("binary").alias("key"), F.encode(F.lit(tick(1)), "UTF-8").alias("value")]
    log = spark.range(6000).withColumn("topic", F.concat(F.lit("t"), F.col("id") % 5000)).withColumn("partition", F.lit(0)).select(*columns)
    batch = position_rows(log)
    merge_positions(batch.where("offset < 5500"), table)
    merge_positions(batch, table)
    merge_positions(batch.withColumn("offset", F.col("offset") + 500_000_000), table)
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select("topic", "partition", "offset").distinct().count() == 12_000


def test_market_share_carries_figures_forward(spark):
    day = 86_400_000
    rows = [(LOGGED_MS, "a", 1.0), (LOGGED_MS, "a", 3.0), (LOGGED_MS + 5 * day, "b", 1.0), (LOGGED_MS, "c", float("nan")),
            (5, "d", 1.0), (LOGGED_MS * 1_000_000, "e", 1.0), (None, "f", 1.0), (LOGGED_MS, None, 1.0)]
    ticks = spark.createDataFrame(rows, "timestamp long, id string, marketCapUsd double")
    found = sorted((str(r.day), r.id, r.market_cap_usd, r.share_percent) for r in market_share_by_day(ticks).collect())
    assert found == [("2025-04-02", "a", 3.0, 100.0), ("2025-04-07", "a", 3.0, 75.0), ("2025-04-07", "b", 1.0, 25.0)]
    assert market_share_by_day(spark.createDataFrame([], ARCHIVE_TICK)).count() == 0
