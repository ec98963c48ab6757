"""Batch reports against the DuckDB statements kept beside them."""

from __future__ import annotations

import pytest
from compare import rows_equal
from conftest import duckdb_rows

from tickline.plans import feed, history, lists, responses, spot
from tickline.streaming import archive, ingest, live_stats

CASES = [
    (history.asset_stats_history, history.ASSET_STATS_HISTORY_SQL),
    (history.asset_stats_by_day, history.ASSET_STATS_BY_DAY_SQL),
    (history.asset_stats_by_hour, history.ASSET_STATS_BY_HOUR_SQL),
    (history.archive_window_stats, history.ARCHIVE_WINDOW_STATS_SQL),
    (history.archive_window_stats_6h, history.ARCHIVE_WINDOW_STATS_6H_SQL),
    (history.trailing_report, history.TRAILING_REPORT_SQL),
    (history.trailing_report_24h, history.TRAILING_REPORT_24H_SQL),
    (history.trailing_report_backfill, history.TRAILING_REPORT_BACKFILL_SQL),
    (history.dedup_archive, history.DEDUP_ARCHIVE_SQL),
    (history.archive_quality_report, history.ARCHIVE_QUALITY_REPORT_SQL),
    (history.tick_gaps, history.TICK_GAPS_SQL),
    (history.asset_daily_change, history.ASSET_DAILY_CHANGE_SQL),
    (history.market_share_by_day, history.MARKET_SHARE_BY_DAY_SQL),
    (history.clean_history, history.CLEAN_HISTORY_SQL),
    (responses.rejected_asset_responses, responses.REJECTED_ASSET_RESPONSES_SQL),
    (responses.rejection_summary, responses.REJECTION_SUMMARY_SQL),
    (responses.response_ticks, responses.RESPONSE_TICKS_SQL),
    (ingest.live_rejection_counts, responses.LIVE_REJECTION_COUNTS_SQL),
    (responses.response_latency, responses.RESPONSE_LATENCY_SQL),
    (spot.spot_quotes, spot.SPOT_QUOTES_SQL),
    (spot.spot_price_check, spot.SPOT_PRICE_CHECK_SQL),
    (responses.end_to_end_window_stats, responses.END_TO_END_WINDOW_STATS_SQL),
    (responses.response_trailing_report, responses.RESPONSE_TRAILING_REPORT_SQL),
    (lists.rejected_list_responses, lists.REJECTED_LIST_RESPONSES_SQL),
    (lists.first_asset_quotes, lists.FIRST_ASSET_QUOTES_SQL),
    (lists.all_asset_quotes, lists.ALL_ASSET_QUOTES_SQL),
    (lists.list_snapshot_stats, lists.LIST_SNAPSHOT_STATS_SQL),
    (archive.archive_ticks, archive.ARCHIVE_TICKS_SQL),
    (archive.archive_ticks_exactly_once, archive.ARCHIVE_TICKS_EXACTLY_ONCE_SQL),
    (archive.archive_legacy_ticks, archive.ARCHIVE_LEGACY_TICKS_SQL),
    (archive.archive_legacy_unmapped, archive.ARCHIVE_LEGACY_UNMAPPED_SQL),
    (live_stats.live_window_stats, live_stats.LIVE_WINDOW_STATS_SQL),
    (live_stats.live_window_stats_epoch_seconds, live_stats.LIVE_WINDOW_STATS_EPOCH_SECONDS_SQL),
    (feed.late_feed_ticks, feed.LATE_FEED_TICKS_SQL),
    (feed.feed_corrupt_messages, feed.FEED_CORRUPT_MESSAGES_SQL),
    (feed.archive_feed_reconciliation, feed.ARCHIVE_FEED_RECONCILIATION_SQL),
    (feed.feed_topic_volume, feed.FEED_TOPIC_VOLUME_SQL),
    (feed.feed_offset_ranges, feed.FEED_OFFSET_RANGES_SQL),
    (feed.feed_consumer_lag, feed.FEED_CONSUMER_LAG_SQL),
    (feed.feed_repeated_messages, feed.FEED_REPEATED_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    got = [tuple(r) for r in job(spark, folder).collect()]
    rows_equal(got, duckdb_rows(folder, sql))


ZONED = [c for c in CASES if c[0].__name__ in (
    "asset_stats_by_day", "asset_stats_by_hour", "archive_window_stats_6h", "rejection_summary", "feed_topic_volume",
    "archive_feed_reconciliation", "live_window_stats", "response_latency")]


@pytest.mark.parametrize("job,sql", ZONED, ids=[c[0].__name__ for c in ZONED])
def test_days_and_hours_do_not_follow_the_session_zone(spark, smoke_folder, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = [tuple(r) for r in job(spark, smoke_folder).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    rows_equal(got, duckdb_rows(smoke_folder, sql))
