"""Continuous ingestion of captured responses.

Responses are read as a stream with a fixed schema and classified exactly
as the batch jobs do. Each micro-batch is kept once and written twice:
accepted messages to the topic log and refused responses, with their
reasons, to a quarantine table. Both go under ``batch_id=<n>`` folders that
a retried batch replaces, so a restart from the checkpoint neither loses a
response nor publishes part of one. Publishing to Kafka instead is at least
once: a retried batch may publish its messages again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickline.operators import lists
from tickline.operators import responses as resp
from tickline.schemas import ASSET_RESPONSES, LIST_RESPONSES
from tickline.sources.log import kafka_sink, log_layout
from tickline.session import run_dir
from tickline.sources.sinks import latest_snapshot, require_own_checkpoint, snapshot_sink, start, table_exists
from tickline.sources.tables import stream_table
from tickline.streaming.runner import AVAILABLE_NOW, run_to_end


def _publish_batches(log: str | None, quarantine: str, classify: Callable, messages: Callable, rejected: Callable,
                     kafka_bootstrap: str | None = None):
    def publish(batch: DataFrame, batch_id: int) -> None:
        tagged = classify(batch).persist()
        try:
            if kafka_bootstrap:
                kafka_sink(messages(tagged), kafka_bootstrap)
            else:
                log_layout(messages(tagged)).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
            rejected(tagged).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            tagged.unpersist()

    return publish


def start_ingest(responses: DataFrame, log: str | None, quarantine: str, checkpoint: str,
                 trigger: dict | None = None, kafka_bootstrap: str | None = None) -> StreamingQuery:
    """Publish tick messages of a stream of single-asset responses, to the
    Parquet log ``log`` or, with ``kafka_bootstrap``, to Kafka (at least once)."""
    publish = _publish_batches(log, quarantine, resp.classify_responses, resp.tick_messages, resp.rejected_responses,
                               kafka_bootstrap)
    for folder in (None if kafka_bootstrap else log, quarantine):
        if folder:
            require_own_checkpoint(responses.sparkSession, folder, checkpoint)
    return start(responses.writeStream.foreachBatch(publish), checkpoint, trigger)


def start_split_feed(responses: DataFrame, log: str | None, quarantine: str, checkpoint: str,
                     trigger: dict | None = None, kafka_bootstrap: str | None = None) -> StreamingQuery:
    """Publish the three views of each list response of a stream, to the
    Parquet log ``log`` or, with ``kafka_bootstrap``, to Kafka."""
    publish = _publish_batches(log, quarantine, lists.classify_lists, lists.split_feed, lists.rejected_lists,
                               kafka_bootstrap)
    for folder in (None if kafka_bootstrap else log, quarantine):
        if folder:
            require_own_checkpoint(responses.sparkSession, folder, checkpoint)
    return start(responses.writeStream.foreachBatch(publish), checkpoint, trigger)


def start_rejection_counts(responses: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the running count of refused responses per asset and reason in ``table``."""
    counts = resp.rejection_counts(resp.classify_responses(responses))
    return snapshot_sink(counts, table, checkpoint, trigger)


def _read_log(spark: SparkSession, log: str, schema_from: DataFrame) -> DataFrame:
    columns = ["request_id", "topic", "value"]
    if not table_exists(spark, log):
        return spark.createDataFrame([], schema_from.select(*columns).schema)
    return spark.read.parquet(log).select(*columns)


def ingest_asset_responses_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the captured single-asset responses through ingestion and read the published log."""
    folder = run_dir(spark, "ingest_asset_responses_stream")
    stream = stream_table(spark, root, "asset_responses", ASSET_RESPONSES)
    run_to_end(start_ingest(stream, f"{folder}/log", f"{folder}/quarantine", f"{folder}/checkpoint", AVAILABLE_NOW))
    empty = resp.tick_messages(resp.classify_responses(spark.createDataFrame([], ASSET_RESPONSES)))
    return _read_log(spark, f"{folder}/log", empty)


def split_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the captured list responses through the split feed and read the published log."""
    folder = run_dir(spark, "split_feed_stream")
    stream = stream_table(spark, root, "list_responses", LIST_RESPONSES)
    run_to_end(start_split_feed(stream, f"{folder}/log", f"{folder}/quarantine", f"{folder}/checkpoint",
                                AVAILABLE_NOW))
    empty = lists.split_feed(lists.classify_lists(spark.createDataFrame([], LIST_RESPONSES)))
    return _read_log(spark, f"{folder}/log", empty)


def live_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the captured single-asset responses and read the final refusal counts."""
    folder = run_dir(spark, "live_rejection_counts")
    stream = stream_table(spark, root, "asset_responses", ASSET_RESPONSES)
    run_to_end(start_rejection_counts(stream, f"{folder}/table", f"{folder}/checkpoint", AVAILABLE_NOW))
    schema = resp.rejection_counts(resp.classify_responses(spark.createDataFrame([], ASSET_RESPONSES))).schema
    return latest_snapshot(spark, f"{folder}/table", schema)
