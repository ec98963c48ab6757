"""Live per-topic window statistics of tick messages.

One stream subscribes to every tick topic and keys its state by topic, so
a new asset needs no new job. Each message is decoded with the narrow live
schema (``timestamp``, ``priceUsd``, ``volumeUsd24Hr``), messages without
an event time are dropped, and the window measures are kept per topic and
epoch-aligned tumbling window.

Output modes:

* ``complete`` prints or stores the whole result each trigger (stored
  results are kept as one snapshot per trigger). A late tick
  always revises its window and nothing is dropped, but the watermark then
  evicts nothing either, so state grows with the history; keep it in the
  RocksDB state store for long runs.
* ``update`` emits the windows a trigger changed. Ticks later than the
  watermark are dropped and closed windows are evicted, bounding state.
* ``append`` emits each window once, after the watermark passes its end.

Update and append modes leave out ticks dated well ahead of the log, out of
range or in seconds; ``impossible_event_times`` lists them.

One query has one watermark for all topics, so in update and append modes
a fast topic can make a slow topic's ticks late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.functions.time import duration_ms, event_time, floor_to
from tickline.operators.decode import decode_ticks
from tickline.operators.restore import time_fault
from tickline.operators.stats import WINDOW_NAMES, window_bounds, window_measures
from tickline.schemas import LIVE_TICK
from tickline.session import run_dir
from tickline.sources.log import topic_source
from tickline.sources.sinks import (
    console_sink,
    latest_snapshot,
    latest_updates,
    parquet_append_sink,
    snapshot_sink,
    update_log_sink,
)
from tickline.streaming.runner import AVAILABLE_NOW, run_to_end

WINDOW = "2 minutes"
WATERMARK = "2 minutes"


def live_ticks(messages: DataFrame, possible_only: bool = False) -> DataFrame:
    """``topic, timestamp, priceUsd, volumeUsd24Hr`` of every message with an event time.

    With ``possible_only`` ticks whose time cannot be right are left out: one
    dated far ahead would move the watermark past all ticks that are on time.
    """
    logged = messages.select("topic", "value", F.unix_millis("timestamp").alias("_log_ms"))
    ticks = decode_ticks(logged, LIVE_TICK, keep=("topic", "_log_ms")).where(F.col("timestamp").isNotNull())
    if possible_only:
        ticks = ticks.where(time_fault(F.col("timestamp"), F.col("_log_ms")).isNull())
    return ticks.drop("_log_ms")


def watermark(stream: DataFrame, delay=WATERMARK, column: str = "event_time") -> DataFrame:
    """Declare how late a tick may arrive, by event time, before it is dropped.

    Only update and append output act on it; complete output keeps every window.
    """
    return stream.withWatermark(column, delay)


def window_stats_stream(messages: DataFrame, duration=WINDOW, watermark_delay=WATERMARK, possible_only: bool = False) -> DataFrame:
    """Window measures per topic and window, with event time in epoch milliseconds.

    Ticks whose window begins or ends outside the range of a timestamp are dropped.
    """
    start, end = window_bounds(F.col("timestamp"), duration_ms(duration))
    ticks = live_ticks(messages, possible_only).where(event_time(start).isNotNull() & event_time(end).isNotNull())
    timed = ticks.withColumn("event_time", event_time(F.col("timestamp")))
    grouped = watermark(timed, watermark_delay).groupBy("topic", F.window("event_time", duration))
    stats = grouped.agg(*window_measures())
    return stats.select(
        "topic",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *WINDOW_NAMES,
    )


def window_stats_stream_epoch_seconds(messages: DataFrame, duration=WINDOW,
                                        watermark_delay=WATERMARK) -> DataFrame:
    """Window measures with the epoch-ms timestamp read as seconds, for
    comparison with consumers that cast the long straight to a timestamp: a
    "2 minute" window then spans 120 ms. Bounds stay longs in the
    timestamp's own units. Complete output only."""
    size = duration_ms(duration) // 1000
    ts = F.col("timestamp")
    timed = live_ticks(messages).withColumn("event_time", event_time(ts, "s"))
    grouped = watermark(timed, watermark_delay).groupBy("topic", floor_to(ts, size).alias("window_start"))
    stats = grouped.agg(*window_measures())
    return stats.select("topic", "window_start", F.try_add("window_start", F.lit(size)).alias("window_end"),
                        *WINDOW_NAMES)


def start_console(messages: DataFrame, mode: str = "complete", checkpoint: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Print every trigger's result, untruncated, until the query is stopped."""
    return console_sink(window_stats_stream(messages, possible_only=mode != "complete"), mode, checkpoint, trigger)


def start_table(messages: DataFrame, folder: str, mode: str = "complete", trigger: dict | None = None,
                epoch_seconds: bool = False, checkpoint: str | None = None) -> StreamingQuery:
    """Keep the statistics in Parquet under ``folder``, checkpointed in
    ``checkpoint`` (``folder/checkpoint`` when not given)."""
    frame = (window_stats_stream_epoch_seconds(messages) if epoch_seconds
             else window_stats_stream(messages, possible_only=mode != "complete"))
    checkpoint = checkpoint or f"{folder}/checkpoint"
    if mode == "complete":
        return snapshot_sink(frame, f"{folder}/table", checkpoint, trigger)
    if mode == "update":
        return update_log_sink(frame, f"{folder}/updates", checkpoint, trigger)
    if mode == "append":
        return parquet_append_sink(frame, f"{folder}/table", checkpoint, trigger)
    raise ValueError(f"unknown output mode {mode!r}")


def read_result(spark: SparkSession, folder: str, mode: str, schema) -> DataFrame:
    """The current result of a table-backed live statistics query."""
    if mode == "update":
        return latest_updates(spark, f"{folder}/updates", ["topic", "window_start"], schema)
    if mode == "complete":
        return latest_snapshot(spark, f"{folder}/table", schema)
    return spark.read.schema(schema).parquet(f"{folder}/table")


def _run(spark: SparkSession, root: str, name: str, mode: str, epoch_seconds: bool = False) -> DataFrame:
    folder = run_dir(spark, name)
    messages = topic_source(spark, root, tick_topics_only=True)
    frame = window_stats_stream_epoch_seconds(messages) if epoch_seconds else window_stats_stream(messages)
    run_to_end(start_table(messages, folder, mode, AVAILABLE_NOW, epoch_seconds))
    return read_result(spark, folder, mode, frame.schema)


def live_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Complete-mode live statistics over the whole log."""
    return _run(spark, root, "live_window_stats", "complete")


def live_window_stats_update(spark: SparkSession, root: str) -> DataFrame:
    """Update-mode live statistics with a 2-minute watermark, folded to the latest value per window."""
    return _run(spark, root, "live_window_stats_update", "update")


def live_window_stats_append(spark: SparkSession, root: str) -> DataFrame:
    """Append-mode live statistics: the windows the watermark has closed."""
    return _run(spark, root, "live_window_stats_append", "append")


def live_window_stats_epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Complete-mode live statistics with timestamps read as seconds."""
    return _run(spark, root, "live_window_stats_epoch_seconds", "complete", epoch_seconds=True)


# Tick messages with the event time and measures the live statistics read.
_LIVE_TICKS_SQL = """
WITH m AS (
  SELECT topic, try(decode(value)) AS txt FROM feed_log WHERE topic NOT IN ('topic1', 'topic2', 'topic3')
), x AS (
  SELECT topic, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM m
), k AS (
  SELECT topic,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS ts,
    CASE WHEN json_type(j, '$.priceUsd') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.priceUsd') AS DOUBLE) END AS p,
    CASE WHEN json_type(j, '$.volumeUsd24Hr') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN CAST(json_extract_string(j, '$.volumeUsd24Hr') AS DOUBLE) END AS v
  FROM x
)
"""
_MEASURES_SQL = "avg(p) AS avg_price_USD, sum(v) AS total_volume_USD, max(p) AS max_price_USD"

# Per-topic 2-minute window measures over every tick message.
LIVE_WINDOW_STATS_SQL = _LIVE_TICKS_SQL + f"""
SELECT topic, make_timestamp(w * 120000000) AS window_start, make_timestamp((w + 1) * 120000000) AS window_end,
       {_MEASURES_SQL}
FROM (SELECT *, CAST(floor(ts / 120000.0) AS BIGINT) AS w FROM k WHERE ts IS NOT NULL) GROUP BY topic, w
"""

# The same with the epoch-ms timestamp read as seconds: 120-unit windows, bounds as longs.
LIVE_WINDOW_STATS_EPOCH_SECONDS_SQL = _LIVE_TICKS_SQL + f"""
SELECT topic, w * 120 AS window_start, w * 120 + 120 AS window_end, {_MEASURES_SQL}
FROM (SELECT *, CAST(floor(ts / 120.0) AS BIGINT) AS w FROM k WHERE ts IS NOT NULL) GROUP BY topic, w
"""
