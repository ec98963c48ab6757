"""Streaming jobs over hand-built logs: late data per output mode, restarts, replays."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import time

import pytest

from tickline.schemas import FEED_LOG
from tickline.sources.tables import stream_folder
from tickline.streaming import archive, live_stats
from tickline.streaming.runner import AVAILABLE_NOW, run_to_end

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC
LOG_TIME = dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc)


def _message(offset, price, position):
    ts = None if offset is None else T0 + offset
    value = json.dumps({"timestamp": ts, "priceUsd": price, "volumeUsd24Hr": 1}).encode()
    return ("alpha", 0, position, LOG_TIME, 0, None, value)


def _write_batches(spark, folder, batches, start=0):
    """One Parquet file per batch, written in order so they stream in order."""
    position = start
    for i, batch in enumerate(batches):
        rows = []
        for offset, price in batch:
            rows.append(_message(offset, price, position))
            position += 1
        spark.createDataFrame(rows, FEED_LOG).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return position


LATE_BATCHES = [
    [(0, 10.0), (119_999, 20.0)],
    [(600_000, 30.0)],
    [(610_000, 50.0)],
    [(30_000, 90.0), (None, 7.0)],
]


def _window_rows(df):
    return sorted((r.window_start.replace(tzinfo=dt.timezone.utc).minute, r.avg_price_USD, r.total_volume_USD,
                   r.max_price_USD) for r in df.collect())


@pytest.fixture(scope="module")
def late_log(spark):
    folder = tempfile.mkdtemp(prefix="late-log-")
    _write_batches(spark, folder, LATE_BATCHES)
    return folder


@pytest.mark.parametrize("mode,expected", [
    ("complete", [(0, 40.0, 3.0, 90.0), (10, 40.0, 2.0, 50.0)]),
    ("update", [(0, 15.0, 2.0, 20.0), (10, 40.0, 2.0, 50.0)]),
    ("append", [(0, 15.0, 2.0, 20.0)]),
])
def test_late_ticks_per_output_mode(spark, late_log, mode, expected):
    out = tempfile.mkdtemp(prefix=f"live-{mode}-")
    messages = stream_folder(spark, late_log, FEED_LOG, max_files_per_trigger=1)
    run_to_end(live_stats.start_table(messages, out, mode, AVAILABLE_NOW))
    schema = live_stats.window_stats_stream(messages).schema
    assert _window_rows(live_stats.read_result(spark, out, mode, schema)) == expected


def test_epoch_seconds_mode_reads_milliseconds_as_seconds(spark):
    log = tempfile.mkdtemp(prefix="ref-units-")
    _write_batches(spark, log, [[(0, 1.0), (5_000, 2.0), (10_000, 3.0)]])
    out = tempfile.mkdtemp(prefix="ref-units-out-")
    messages = stream_folder(spark, log, FEED_LOG)
    run_to_end(live_stats.start_table(messages, out, "complete", AVAILABLE_NOW, epoch_seconds=True))
    schema = live_stats.window_stats_stream_epoch_seconds(messages).schema
    rows = live_stats.read_result(spark, out, "complete", schema).collect()
    assert sorted(r.window_start for r in rows) == sorted(t - t % 120 for t in (T0, T0 + 5_000, T0 + 10_000))
    assert all(r.window_end - r.window_start == 120 for r in rows)


def test_archive_resumes_after_restart_without_loss(spark):
    log = tempfile.mkdtemp(prefix="archive-log-")
    out = tempfile.mkdtemp(prefix="archive-out-")
    end = _write_batches(spark, log, [[(0, 1.0)], [(1_000, 2.0)]])
    run_to_end(archive.start_archive(stream_folder(spark, log, FEED_LOG), f"{out}/t", f"{out}/c", AVAILABLE_NOW))
    assert spark.read.parquet(f"{out}/t").count() == 2
    _write_batches(spark, log, [[(2_000, 3.0), (2_000, 3.0)]], start=end)
    run_to_end(archive.start_archive(stream_folder(spark, log, FEED_LOG), f"{out}/t", f"{out}/c", AVAILABLE_NOW))
    prices = sorted(r.priceUsd for r in spark.read.parquet(f"{out}/t").collect())
    assert prices == [1.0, 2.0, 3.0, 3.0]


def test_position_merge_ignores_replays(spark):
    log = tempfile.mkdtemp(prefix="merge-log-")
    out = tempfile.mkdtemp(prefix="merge-out-")
    _write_batches(spark, log, [[(0, 1.0), (1_000, 1.0)], [(2_000, 2.0)]])
    for attempt in range(2):
        messages = stream_folder(spark, log, FEED_LOG)
        run_to_end(archive.start_position_merge(messages, f"{out}/t", f"{out}/c{attempt}", AVAILABLE_NOW))
    rows = spark.read.parquet(f"{out}/t").collect()
    assert sorted(r.offset for r in rows) == [0, 1, 2]


def test_jdbc_archiver_appends_every_message(spark):
    import uuid

    log = tempfile.mkdtemp(prefix="jdbc-log-")
    out = tempfile.mkdtemp(prefix="jdbc-out-")
    _write_batches(spark, log, [[(0, 1.0), (0, 1.0)], [(1_000, None)]])
    url = f"jdbc:derby:memory:arch{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    messages = stream_folder(spark, log, FEED_LOG, max_files_per_trigger=1)
    run_to_end(archive.start_archive_jdbc(messages, url, "crypto_assets", f"{out}/c", props, AVAILABLE_NOW))
    from tickline.sources.jdbc import jdbc_scan

    prices = sorted((r.priceUsd is None, r.priceUsd) for r in jdbc_scan(spark, url, "crypto_assets", props).collect())
    assert prices == [(False, 1.0), (False, 1.0), (True, None)]


def test_console_sink_runs_over_every_message(spark):
    log = tempfile.mkdtemp(prefix="console-log-")
    _write_batches(spark, log, [[(i * 120_000, float(i)) for i in range(30)]])
    messages = stream_folder(spark, log, FEED_LOG)
    query = live_stats.start_console(messages, "complete", tempfile.mkdtemp(prefix="console-c-"), AVAILABLE_NOW)
    run_to_end(query)
    progress = [p for p in query.recentProgress if p["numInputRows"]]
    assert "Console" in progress[0]["sink"]["description"]
    assert sum(p["numInputRows"] for p in progress) == 30


def test_a_table_kept_as_a_folder_streams_all_its_files(spark, smoke_folder):
    root = tempfile.mkdtemp(prefix="folder-table-")
    log = spark.read.parquet(f"{smoke_folder}/feed_log.parquet")
    log.repartition(3).write.parquet(f"{root}/feed_log.parquet")
    expected = log.where("topic NOT IN ('topic1', 'topic2', 'topic3')").count()
    assert archive.archive_ticks(spark, root).count() == expected


def test_streamed_ingest_and_split_feed_equal_the_batch_jobs(spark, folder):
    from tickline.plans import lists, responses
    from tickline.streaming import ingest

    def rows(df):
        return sorted((r.request_id, r.topic, bytes(r.value)) for r in df.collect())

    assert rows(ingest.ingest_asset_responses_stream(spark, folder)) == rows(responses.ingest_asset_responses(spark, folder))
    assert rows(ingest.split_feed_stream(spark, folder)) == rows(lists.split_feed(spark, folder))


def test_ingest_resumes_after_restart_publishing_each_response_once(spark, smoke_folder):
    from tickline.operators import responses as resp
    from tickline.schemas import ASSET_RESPONSES
    from tickline.streaming import ingest

    src = tempfile.mkdtemp(prefix="ingest-src-")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    all_rows = spark.read.schema(ASSET_RESPONSES).parquet(f"{smoke_folder}/asset_responses.parquet")
    cut = "fetched_at < TIMESTAMP '2025-04-15 00:00:00+00:00'"
    first, second = all_rows.where(cut), all_rows.where(f"NOT ({cut})")
    first.coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = stream_folder(spark, src, ASSET_RESPONSES)
        run_to_end(ingest.start_ingest(stream, f"{out}/log", f"{out}/q", f"{out}/c", AVAILABLE_NOW))

    run()
    time.sleep(1.1)
    second.coalesce(1).write.mode("append").parquet(src)
    run()
    published = sorted(r.request_id for r in spark.read.parquet(f"{out}/log").collect())
    expected = sorted(r.request_id for r in resp.tick_messages(resp.classify_responses(all_rows)).collect())
    assert published == expected
