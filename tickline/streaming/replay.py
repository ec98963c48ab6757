"""Replaying a kept log through the live window statistics, as a job that read it hour by hour would have given them.

What a watermark drops depends on how a stream was cut into micro-batches. Here
every UTC hour of log time counts as one, however the files of the log are
cut: an hour's ticks are judged by the greatest event time of the hours before
it. So a replay gives the same result every time, and a log of many years runs
in as few micro-batches as its files allow.

Between micro-batches the job keeps the windows that can still change and the
event times of the last hours, as versions of a small table. Late ticks and
those whose time cannot be right go to tables of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.functions.time import MS_PER_HOUR, duration_ms, event_time, floor_to
from tickline.operators.decode import decode_ticks
from tickline.operators.restore import time_fault
from tickline.operators.stats import WINDOW_NAMES
from tickline.schemas import LIVE_TICK
from tickline.session import run_dir
from tickline.sources.log import topic_source
from tickline.sources.sinks import require_own_checkpoint, start
from tickline.sources.versions import VersionWriter, committed_versions
from tickline.streaming.live_stats import WATERMARK, WINDOW
from tickline.streaming.runner import AVAILABLE_NOW, run_to_end

#: A window as kept between micro-batches: sums and counts that later ticks can be added to.
OPEN_WINDOWS = "topic string, window_ms long, price_sum double, prices long, total_volume_USD double, max_price_USD double"
#: The greatest event time up to the end of an hour of log time.
HOURS = "log_hour long, greatest long"
SET_ASIDE = "topic string, partition int, offset long, event_ms long, reason string"
LATE = "topic string, partition int, offset long, event_ms long"
STATS = "topic string, window_start timestamp, window_end timestamp, avg_price_USD double, total_volume_USD double, max_price_USD double"
#: Hours before the current one whose event times are still needed.
HELD_HOURS = 3


def timed_ticks(messages: DataFrame) -> DataFrame:
    """Every message with its position, hour of log time, event time, measures and the ``reason`` why its time cannot be right."""
    logged = messages.withColumn("log_ms", F.unix_millis("timestamp"))
    ticks = decode_ticks(logged, LIVE_TICK, keep=("topic", "partition", "offset", "log_ms"))
    return ticks.select("topic", "partition", "offset", floor_to(F.col("log_ms"), MS_PER_HOUR).alias("log_hour"),
                        F.col("timestamp").alias("event_ms"), "priceUsd", "volumeUsd24Hr",
                        time_fault(F.col("timestamp"), F.col("log_ms")).alias("reason"))


def hours_with_watermarks(ticks: DataFrame, known: DataFrame, delay_ms: int) -> DataFrame:
    """Each hour with a message (``log_hour``), the ``greatest`` event time so far, and the ``watermark`` its ticks are judged by.

    That is the one that held during the hour before: ``delay_ms`` before the
    greatest event time up to the last hour but one. There is one row per hour,
    so ordering them all takes one small task.
    """
    possible = F.when(F.col("reason").isNull(), F.col("event_ms"))
    new = ticks.groupBy("log_hour").agg(F.max(possible).alias("greatest"))
    hours = new.union(known).groupBy("log_hour").agg(F.max("greatest").alias("greatest"))
    order = Window.orderBy("log_hour")
    so_far = hours.withColumn("greatest", F.max("greatest").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return so_far.withColumn("watermark", F.lag("greatest", 2).over(order) - delay_ms)


def merged_windows(windows: DataFrame) -> DataFrame:
    """Partial windows (OPEN_WINDOWS) with equal keys added up."""
    return windows.groupBy("topic", "window_ms").agg(
        F.sum("price_sum").alias("price_sum"), F.sum("prices").alias("prices"),
        F.sum("total_volume_USD").alias("total_volume_USD"), F.max("max_price_USD").alias("max_price_USD"))


def as_stats(windows: DataFrame, size_ms: int) -> DataFrame:
    """Partial windows as the live statistics show them."""
    start_ms = F.col("window_ms")
    return windows.withColumn("avg_price_USD", F.when(F.col("prices") > 0, F.col("price_sum") / F.col("prices"))).select(
        "topic", event_time(start_ms).alias("window_start"), event_time(start_ms + size_ms).alias("window_end"), *WINDOW_NAMES)


def is_late(window_ms: Column, size_ms: int, watermark: Column) -> Column:
    """Whether a window had ended by the watermark; never before there is one."""
    return F.coalesce(window_ms + size_ms <= watermark, F.lit(False))


class Replay:
    """Takes the micro-batches of a log in log-time order and keeps the results in ``folder``.

    ``updates`` has the windows that each micro-batch changed, ``late`` the
    dropped ticks and ``set_aside`` those with an impossible time. All three,
    and what is kept for the next micro-batch, become visible together.
    """

    def __init__(self, spark: SparkSession, folder: str, duration=WINDOW, delay=WATERMARK):
        self.folder, self.size_ms, self.delay_ms = folder, duration_ms(duration), duration_ms(delay)
        self.writer = VersionWriter(spark, f"{folder}/batches")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Judge the ticks of one micro-batch (see :func:`timed_ticks`), and add the others to their windows."""
        spark, done = batch.sparkSession, committed_versions(batch.sparkSession, self.writer.path)
        before = done.get(max((number for number in done if number < batch_id), default=-1))

        def held(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{before}/{name}") if before else spark.createDataFrame([], schema)

        known = held("hours", HOURS)
        latest = known.agg(F.max("log_hour")).first()[0]
        # A message that was logged earlier than what is done already arrives with the latest hour.
        ticks = batch.withColumn("log_hour", F.greatest("log_hour", F.lit(latest).cast("long"))).persist()

        def write(folder: str) -> None:
            number = F.lit(batch_id).cast("long").alias("batch")
            hours_with_watermarks(ticks, known, self.delay_ms).write.parquet(f"{folder}/all_hours")
            hours = spark.read.schema(f"{HOURS}, watermark long").parquet(f"{folder}/all_hours")
            hours.orderBy(F.desc("log_hour")).limit(HELD_HOURS).select("log_hour", "greatest").write.parquet(f"{folder}/hours")
            ticks.where("reason is not null").select("topic", "partition", "offset", "event_ms", "reason", number).write.parquet(f"{folder}/set_aside")
            judged = ticks.where("reason is null and event_ms is not null").join(hours.select("log_hour", "watermark"), "log_hour")
            judged = judged.withColumn("window_ms", floor_to(F.col("event_ms"), self.size_ms))
            late = is_late(F.col("window_ms"), self.size_ms, F.col("watermark"))
            judged.where(late).select("topic", "partition", "offset", "event_ms", number).write.parquet(f"{folder}/late")
            new = judged.where(~late).groupBy("topic", "window_ms").agg(
                F.sum("priceUsd").alias("price_sum"), F.count("priceUsd").alias("prices"),
                F.sum("volumeUsd24Hr").alias("total_volume_USD"), F.max("priceUsd").alias("max_price_USD"))
            old = held("open_windows", OPEN_WINDOWS)
            changed = new.select("topic", "window_ms")
            merged = merged_windows(new.unionByName(old)).join(changed.withColumn("changed", F.lit(True)), ["topic", "window_ms"], "left")
            merged.write.parquet(f"{folder}/windows")
            windows = spark.read.schema(f"{OPEN_WINDOWS}, changed boolean").parquet(f"{folder}/windows")
            as_stats(windows.where("changed"), self.size_ms).select("*", number).write.parquet(f"{folder}/updates")
            # The next message may still belong to the last hour; windows closed by then can no longer change.
            closing = hours.orderBy(F.desc("log_hour")).select("watermark").limit(1)
            closed = is_late(F.col("window_ms"), self.size_ms, F.lit(next((row[0] for row in closing.collect()), None)).cast("long"))
            windows.where(~closed).drop("changed").write.parquet(f"{folder}/open_windows")

        self.writer.publish(write, batch_id)
        ticks.unpersist()


def start_replay(messages: DataFrame, folder: str, duration=WINDOW, delay=WATERMARK, trigger: dict | None = None) -> StreamingQuery:
    """Replay the stream ``messages``, whose files must come in log-time order, into ``folder``, where a later run goes on."""
    replay = Replay(messages.sparkSession, folder, duration, delay)
    require_own_checkpoint(messages.sparkSession, f"{folder}/batches", f"{folder}/checkpoint")
    return start(timed_ticks(messages).writeStream.foreachBatch(replay.add), f"{folder}/checkpoint", trigger)


def read_replayed(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """All rows of ``updates``, ``late`` or ``set_aside``, with the micro-batch that gave them as ``batch``."""
    found = [f"{place}/{name}" for place in committed_versions(spark, f"{folder}/batches").values()]
    reader = spark.read.schema(f"{schema}, batch long")
    return reader.parquet(*found) if found else spark.createDataFrame([], f"{schema}, batch long")


def replayed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every window as last updated."""
    updates = read_replayed(spark, folder, "updates", STATS)
    latest = updates.groupBy("topic", "window_start").agg(F.max_by(F.struct("window_end", *WINDOW_NAMES), "batch").alias("row"))
    return latest.select("topic", "window_start", "row.*")


def live_window_stats_replay(spark: SparkSession, root: str) -> DataFrame:
    """The update-mode window statistics of the whole log, replayed hour by hour of log time."""
    folder = run_dir(spark, "live_window_stats_replay")
    run_to_end(start_replay(topic_source(spark, root, tick_topics_only=True), folder, trigger=AVAILABLE_NOW))
    return replayed_stats(spark, folder)
