"""Restoring ticks that the history lost, and listing event times that cannot be right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import restore
from tickline.plans.feed import LOG
from tickline.plans.history import HISTORY, history
from tickline.schemas import ARCHIVE_TICK
from tickline.session import run_dir
from tickline.sources.log import topic_source

REPLAY_LOG = "replay_log"


def restore_lost_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of the kept log that the history table lacks, as often as each is missing."""
    return restore.lost_ticks(topic_source(spark, root, REPLAY_LOG, streaming=False), history(spark, root))


def append_lost_ticks(messages: DataFrame, table: str) -> DataFrame:
    """Append the ticks of ``messages`` that the Parquet history ``table`` lacks, and return them.

    Existing rows stay as they are, and a second run finds nothing to append.
    """
    spark = messages.sparkSession
    lost = restore.lost_ticks(messages, spark.read.schema(ARCHIVE_TICK).parquet(table))
    # Written aside first: the comparison must not read the table while it grows.
    folder = run_dir(spark, "lost-ticks")
    lost.write.parquet(folder)
    found = spark.read.schema(ARCHIVE_TICK).parquet(folder)
    found.write.mode("append").parquet(table)
    return found


def impossible_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of both logs and of the history whose timestamp cannot be their event time, with the reason."""
    live = restore.impossible_message_times(topic_source(spark, root, LOG, tick_topics_only=True, streaming=False), LOG)
    kept = restore.impossible_message_times(topic_source(spark, root, REPLAY_LOG, streaming=False), REPLAY_LOG)
    return live.union(kept).union(restore.impossible_history_times(history(spark, root), HISTORY))
