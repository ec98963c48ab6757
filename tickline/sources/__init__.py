"""Readers and writers: Parquet tables, the topic log, JDBC tables and streaming sinks."""

from tickline.sources.jdbc import jdbc_append, jdbc_append_stream, jdbc_overwrite, jdbc_scan
from tickline.sources.log import (
    TICK_TOPIC_PATTERN,
    kafka_sink,
    kafka_source,
    read_published,
    tick_topics,
    topic_sink,
    topic_source,
)
from tickline.sources.sinks import (
    console_sink,
    latest_snapshot,
    latest_updates,
    parquet_append_sink,
    snapshot_sink,
    table_exists,
    update_log_sink,
)
from tickline.sources.tables import read_table, response_scan, stream_folder, stream_table, table_path
from tickline.sources.versions import read_newest, replace_table

__all__ = [
    "TICK_TOPIC_PATTERN",
    "console_sink",
    "jdbc_append",
    "jdbc_append_stream",
    "jdbc_overwrite",
    "jdbc_scan",
    "kafka_sink",
    "kafka_source",
    "latest_snapshot",
    "latest_updates",
    "parquet_append_sink",
    "read_published",
    "read_newest",
    "read_table",
    "replace_table",
    "response_scan",
    "snapshot_sink",
    "stream_folder",
    "stream_table",
    "table_exists",
    "table_path",
    "tick_topics",
    "topic_sink",
    "topic_source",
    "update_log_sink",
]
