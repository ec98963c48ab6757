"""Reports over the topic log: volume, offsets, repeats, late and lost ticks.

These read the log as a batch table with the columns a Kafka source
delivers, and help size stream jobs, choose restart offsets and trace
ticks between the log and the history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickline.functions.time import utc_day_of_ms, utc_hour_of_timestamp
from tickline.operators.decode import decode_ticks
from tickline.schemas import LIVE_TICK

# Messages that reach the log later than this after their event time are late.
WATERMARK_DELAY_MS = 120_000

_ID_AND_TIME = StructType([StructField("timestamp", LongType()), StructField("id", StringType())])


def topic_volume(log: DataFrame) -> DataFrame:
    """Messages and value bytes per topic and UTC hour of log time; a null value counts 0 bytes."""
    return log.groupBy("topic", utc_hour_of_timestamp(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"),
    )


def offset_ranges(log: DataFrame) -> DataFrame:
    """First and last offset, message count and log-time range per topic-partition."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def repeated_messages(log: DataFrame) -> DataFrame:
    """Values that occur at least twice in a topic (byte-exact), with copy count and first log time."""
    grouped = log.where(F.col("value").isNotNull()).groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_time")
    )
    return grouped.where(F.col("copies") >= 2)


def late_ticks(tick_log: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Tick messages whose log time is more than ``delay_ms`` after their event time."""
    renamed = tick_log.withColumnRenamed("timestamp", "_log")
    decoded = decode_ticks(renamed, StructType([LIVE_TICK["timestamp"]]), keep=("topic", "partition", "offset", "_log"))
    lagged = decoded.where(F.col("timestamp").isNotNull()).select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("event_ms"),
        F.try_subtract(F.unix_millis(F.col("_log")), F.col("timestamp")).alias("lag_ms"),
    )
    # A lag that a long cannot hold is null; it belongs to a time far in the past.
    return lagged.where(F.coalesce(F.col("lag_ms") > delay_ms, F.col("event_ms") < 0))


def reconciliation(tick_log: DataFrame, archive: DataFrame) -> DataFrame:
    """Tick messages in the log against rows in the history, per asset id and UTC day.

    Both sides are tagged and unioned, then counted in one aggregate, so no
    join is needed and an (id, day) on either side alone still gets a row.
    """
    feed = decode_ticks(tick_log, _ID_AND_TIME).select("id", "timestamp", F.lit(1).alias("_f"), F.lit(0).alias("_a"))
    hist = archive.select("id", "timestamp", F.lit(0).alias("_f"), F.lit(1).alias("_a"))
    both = feed.unionByName(hist).where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    counts = both.groupBy("id", utc_day_of_ms(F.col("timestamp")).alias("day")).agg(
        F.sum("_f").cast("long").alias("feed_ticks"), F.sum("_a").cast("long").alias("archive_rows")
    )
    return counts.withColumn("difference", F.col("archive_rows") - F.col("feed_ticks"))


def consumer_lag(checkpoints: DataFrame, log: DataFrame) -> DataFrame:
    """How far the committed offsets of each stream job trail the end of the log, per topic-partition.

    ``checkpoints`` holds one row per file of the jobs' offset and commit logs.
    A job's newest batch found in both counts; a job without one has no row.
    """
    is_offsets, is_commit = F.col("log") == "offsets", F.col("log") == "commits"
    batches = checkpoints.groupBy("job", "batch_id").agg(F.max(is_offsets).alias("planned"), F.max(is_commit).alias("finished"))
    newest = batches.where("planned AND finished").groupBy("job").agg(F.max("batch_id").alias("batch_id"))
    # The first two lines are the version and the metadata; each of the others is one source.
    sources = checkpoints.where(is_offsets).join(newest, ["job", "batch_id"]).select(
        "job", "batch_id", F.explode(F.expr("slice(split(content, '\\n'), 3, 1000000000)")).alias("source"))
    topics = sources.select("job", "batch_id", F.explode(F.from_json("source", "map<string, map<string, bigint>>")).alias("topic", "next"))
    offsets = topics.select("job", "batch_id", "topic", F.explode("next").alias("partition", "next"))
    committed = offsets.groupBy("job", "topic", F.col("partition").cast("int").alias("partition"), "batch_id").agg(
        F.min("next").alias("committed_offset"))
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    lag = F.greatest(F.coalesce(F.col("end_offset") - F.col("committed_offset"), F.lit(0)), F.lit(0)).cast("long")
    return committed.join(ends, ["topic", "partition"], "left").select(
        "job", "topic", "partition", "batch_id", "committed_offset", "end_offset", lag.alias("lag"))
