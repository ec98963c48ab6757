"""The topic log: a Kafka cluster, or an offline Parquet copy with the same columns.

A Kafka source delivers ``topic, partition, offset, timestamp, timestampType,
key, value``; the offline log is a Parquet table with exactly those columns,
so every job reads either one through :func:`topic_source`. Messages are
published with :func:`topic_sink`, to Kafka or to a Parquet folder
partitioned by topic, where a reader that names topics only lists their
folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.schemas import FEED_LOG, SPLIT_FEED_TOPICS
from tickline.sources.tables import read_table, stream_table


def tick_topics() -> Column:
    """True for topics that carry normalised ticks: every topic but the split feed's."""
    return ~F.col("topic").isin(*SPLIT_FEED_TOPICS)


# Kafka subscription pattern for every topic except the split feed's three.
TICK_TOPIC_PATTERN = "^(?!topic[123]$).*"


def kafka_source(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str] | None = None,
    pattern: str | None = None,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics by name or by pattern.

    The Kafka connector is not bundled with Spark; add
    ``org.apache.spark:spark-sql-kafka-0-10`` to the session's packages.
    """
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", bootstrap_servers)
    if pattern is not None:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", ",".join(topics or ()))
    reader = reader.option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_source(
    spark: SparkSession,
    root: str,
    name: str = "feed_log",
    topics: Iterable[str] | None = None,
    tick_topics_only: bool = False,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of the offline log table ``name`` under ``root``, as a stream or a batch.

    ``topics`` keeps only those topics; ``tick_topics_only`` keeps every topic
    that carries ticks. Either filter is applied before anything else, so it
    prunes the scan.
    """
    if streaming:
        df = stream_table(spark, root, name, FEED_LOG, max_files_per_trigger)
    else:
        df = read_table(spark, root, name, FEED_LOG)
    if topics is not None:
        df = df.where(F.col("topic").isin(*list(topics)))
    if tick_topics_only:
        df = df.where(tick_topics())
    return df


def read_published(spark: SparkSession, folder: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Batch read of a Parquet log written by :func:`topic_sink`."""
    df = spark.read.parquet(folder)
    if topics is not None:
        df = df.where(F.col("topic").isin(*list(topics)))
    return df


def log_layout(messages: DataFrame) -> DataFrame:
    """Messages ordered by topic within each task, without a shuffle.

    Each written file then holds its topics in runs, so the Parquet row-group
    statistics let a reader that names topics skip the others. Partitioning
    the folder by topic instead would write one small file per topic per
    task, and a repartition by topic would put a hot topic in one task.
    """
    return messages.sortWithinPartitions("topic")


def topic_sink(messages: DataFrame, folder: str, mode: str = "append") -> None:
    """Publish ``(topic, value, ...)`` rows to a Parquet log folder."""
    log_layout(messages).write.mode(mode).parquet(folder)


def kafka_sink(messages: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Publish ``(topic, value)`` rows to Kafka, each to the topic its row names, with no key."""
    writer = messages.select("topic", "value").write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
