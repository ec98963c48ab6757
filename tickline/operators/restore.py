"""Comparing the topic log with the tick history: lost ticks, and event times that cannot be right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickline.functions.time import MAX_MICROSECONDS
from tickline.operators.decode import decode_ticks
from tickline.operators.quality import SECONDS_TIMESTAMP_LIMIT
from tickline.schemas import ARCHIVE_COLUMNS, ARCHIVE_TICK

#: How far ahead of the log a clock may run: the delay of the live statistics' watermark.
MAX_AHEAD_MS = 120_000


def lost_ticks(messages: DataFrame, history: DataFrame) -> DataFrame:
    """The ticks that ``messages`` hold more often than ``history``, each as often as it is missing.

    Rows are equal when all columns of the archive are, null to null and NaN
    to NaN. Messages that give only nulls are left out. The history is first
    cut down to rows whose hash the log holds too, so its other rows are
    never shuffled whole.
    """
    row_hash = F.xxhash64(*ARCHIVE_COLUMNS)
    logged = decode_ticks(messages).where(F.coalesce(*[F.col(c).cast("string") for c in ARCHIVE_COLUMNS]).isNotNull())
    hashes = logged.select(row_hash.alias("_hash")).distinct()
    held = history.select(*ARCHIVE_COLUMNS, row_hash.alias("_hash")).join(hashes, "_hash", "left_semi").drop("_hash")
    both = logged.select(*ARCHIVE_COLUMNS, F.lit(1).alias("_n")).union(held.select(*ARCHIVE_COLUMNS, F.lit(-1)))
    missing = both.groupBy(*ARCHIVE_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return missing.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(*ARCHIVE_COLUMNS)


def time_fault(event_ms: Column, log_ms: Column | None = None) -> Column:
    """Why epoch milliseconds cannot be an event time: ``out_of_range`` of a timestamp, written in
    ``seconds``, or well ``ahead`` of the log; null for a possible or missing one."""
    found = F.when((event_ms < 0) | (event_ms > MAX_MICROSECONDS // 1000), "out_of_range").when(
        event_ms < SECONDS_TIMESTAMP_LIMIT, "seconds")
    return found if log_ms is None else found.when(event_ms - log_ms > MAX_AHEAD_MS, "ahead")


def impossible_message_times(messages: DataFrame, source: str) -> DataFrame:
    """Tick messages whose timestamp cannot be their event time, with the reason."""
    timed = messages.withColumn("_log_ms", F.unix_millis("timestamp"))
    narrow = StructType([ARCHIVE_TICK["id"], ARCHIVE_TICK["timestamp"]])
    ticks = decode_ticks(timed, narrow, keep=("topic", "partition", "offset", "_log_ms"))
    found = ticks.withColumn("reason", time_fault(F.col("timestamp"), F.col("_log_ms"))).where("reason is not null")
    return found.select(F.lit(source).alias("source"), "topic", "partition", "offset", "id", F.col("timestamp").alias("event_ms"), "reason")


def impossible_history_times(history: DataFrame, source: str) -> DataFrame:
    """Rows of the history whose timestamp cannot be their event time, with the reason; they have no log position."""
    found = history.withColumn("reason", time_fault(F.col("timestamp"))).where("reason is not null")
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("topic", "string"), ("partition", "int"), ("offset", "long"))]
    return found.select(F.lit(source).alias("source"), *nothing, "id", F.col("timestamp").alias("event_ms"), "reason")
