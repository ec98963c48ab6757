"""No 64-bit timestamp fails a job, numbers in text fields keep their text, and of duplicate keys the last counts."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickline.operators import lists, responses, spot
from tickline.operators.decode import decode_ticks
from tickline.plans import feed, history, restore
from tickline.schemas import ARCHIVE_TICK, ASSET_RESPONSES, FEED_LOG, LIST_RESPONSES, SPOT_RESPONSES
from tickline.streaming import archive, live_stats, replay

LOGGED = dt.datetime(2025, 4, 21, tzinfo=dt.timezone.utc)
LOGGED_MS = 1745193600000
EXTREMES = [2**63 - 1, -(2**63), 9223372036854775, -9223372036854775, 9223372036854775807 // 1000 - 60_000, 0, -1, None, LOGGED_MS]


@pytest.fixture(scope="module")
def extreme_tables(spark, tmp_path_factory):
    """A log and a history with the least and greatest timestamps."""
    root = str(tmp_path_factory.mktemp("extreme"))
    ticks = [(t, "a", "1", "A", "A", 1.0, None, 1.0, 2.0, 3.0, 0.5, 3.0, None) for t in EXTREMES]
    spark.createDataFrame(ticks, ARCHIVE_TICK).write.parquet(f"{root}/tick_archive.parquet")
    log = [("a", 0, k, LOGGED, 0, None, json.dumps({"id": "a", "timestamp": t, "priceUsd": 3.0}).encode()) for k, t in enumerate(EXTREMES)]
    for name in ("feed_log", "replay_log"):
        spark.createDataFrame(log, FEED_LOG).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    history.asset_stats_by_day, history.asset_stats_by_hour, history.archive_window_stats, history.archive_window_stats_6h,
    history.trailing_report, history.trailing_report_24h, history.trailing_report_backfill, history.tick_gaps, history.asset_stats_history,
    history.latest_asset_snapshot, history.approx_price_quantiles_by_day, history.asset_daily_change, history.dedup_archive,
    history.archive_quality_report, history.market_share_by_day, feed.late_feed_ticks, feed.archive_feed_reconciliation,
    restore.impossible_event_times, restore.restore_lost_ticks, archive.archive_ticks, archive.archive_ticks_exactly_once,
    live_stats.live_window_stats, live_stats.live_window_stats_update, live_stats.live_window_stats_append,
    live_stats.live_window_stats_epoch_seconds, replay.live_window_stats_replay,
], ids=lambda job: job.__name__)
def test_extreme_timestamps_fail_no_job(spark, extreme_tables, job):
    found = job(spark, extreme_tables)
    # Dates beyond the year 9999 are cast, as Python has none.
    rows = found.select([found[name].cast("string") for name in found.columns]).collect()
    assert rows or job in (restore.restore_lost_ticks, live_stats.live_window_stats_append)


def test_every_timestamp_counts_in_daily_stats(spark, extreme_tables):
    days = history.asset_stats_by_day(spark, extreme_tables)
    assert days.agg({"total_volume": "sum"}).first()[0] == 2.0 * (len(EXTREMES) - 1)


def test_future_ticks_do_not_make_others_late(spark, tmp_path):
    import time

    log = str(tmp_path / "feed_log.parquet")
    for k, event in enumerate([LOGGED_MS, LOGGED_MS + 10**9, LOGGED_MS + 60_000, LOGGED_MS + 61_000]):
        value = json.dumps({"timestamp": event, "priceUsd": 1.0, "volumeUsd24Hr": 1.0}).encode()
        spark.createDataFrame([("a", 0, k, LOGGED + dt.timedelta(minutes=1), 0, None, value)], FEED_LOG).coalesce(1).write.mode("append").parquet(log)
        time.sleep(1.1)
    messages = live_stats.topic_source(spark, str(tmp_path), tick_topics_only=True, max_files_per_trigger=1)
    live_stats.run_to_end(live_stats.start_table(messages, str(tmp_path / "out"), "update", live_stats.AVAILABLE_NOW))
    schema = live_stats.window_stats_stream(messages).schema
    rows = live_stats.read_result(spark, str(tmp_path / "out"), "update", schema).collect()
    assert [row.total_volume_USD for row in rows] == [3.0]


@pytest.mark.parametrize("written", ["1.50", "1e2", "-0.0", "5", "12345678901234567890123", "2.50E+3"])
def test_numbers_in_text_fields_keep_their_text(spark, written):
    text = '{"name": "rank \\"asset_rank\\": 9.9", "asset_rank" : %s, "priceUsd": 1.50}' % written
    row = decode_ticks(spark.createDataFrame([("a", 0, 0, None, 0, None, text.encode())], FEED_LOG)).first()
    assert (row.asset_rank, row.priceUsd, row.symbol) == (written, 1.5, None)


def test_last_of_duplicate_keys_counts(spark):
    """The bodies are made up for the test."""
    asset = '{"rank": "1", "rank": "2", "priceUsd": "oops", "priceUsd": "1.5", "id": "a"}'
    body = f'{{"data": 1, "data": {asset}, "timestamp": null, "timestamp": {LOGGED_MS}}}'
    tick = responses.response_ticks(responses.classify_responses(spark.createDataFrame([(1, "a", 200, body, None)], ASSET_RESPONSES))).first()
    assert (tick.asset_rank, tick.priceUsd, tick.timestamp) == ("2", 1.5, LOGGED_MS)
    listed = f'{{"timestamp": 1, "timestamp": {LOGGED_MS}, "data": [{{"name": "x", "name": "y", "symbol": "s", "priceUsd": "1"}}]}}'
    quote = lists.first_asset_quotes(lists.classify_lists(spark.createDataFrame([(1, 200, listed, None)], LIST_RESPONSES))).first()
    assert (quote.timestamp, quote.name) == (LOGGED_MS, "y")
    single = spark.createDataFrame([(1, 200, '{"data": 0, "data": 1}', None)], SPOT_RESPONSES)
    assert json.loads(spot.spot_payloads(single).first().payload) == {"data": 1}
    assert json.loads(spot.spot_json_lines(single).first().json) == {"data": 1}


@pytest.mark.parametrize(("written", "count"), [("5", 1), ("5.0", 0), ('"5"', 0), ("5e0", 0), ("null", 0)])
def test_list_timestamps_are_json_integers(spark, written, count):
    body = '{"data": [{"name": "n", "symbol": "s", "priceUsd": "1"}], "timestamp": %s}' % written
    classified = lists.classify_lists(spark.createDataFrame([(1, 200, body, None)], LIST_RESPONSES))
    assert lists.first_asset_quotes(classified).count() == lists.all_asset_quotes(classified).count() == count
