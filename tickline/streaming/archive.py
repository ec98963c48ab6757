"""Archiving tick messages from the topic log into history tables.

* :func:`start_archive` appends one decoded row per tick message, repeats and
  undecodable messages included, to a Parquet table. The file sink commits
  each micro-batch through its own log, so a restart from the checkpoint
  resumes where it stopped; rows are never deduplicated on the way.
* :func:`start_archive_jdbc` appends to a SQL table instead; a batch retried
  after a failure may be inserted twice (at least once).
* :func:`start_position_merge` keeps one row per log position
  ``(topic, partition, offset)``: each micro-batch inserts only positions
  not yet stored, so replaying any part of the log changes nothing.
* :func:`start_legacy_archive` writes the split feed's raw assets from
  ``topic1`` to a separate table in the legacy snake_case schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tickline.functions.time import floor_to
from tickline.operators.decode import decode_legacy, decode_ticks
from tickline.schemas import ARCHIVE_COLUMNS, ARCHIVE_TICK, FEED_LOG, LEGACY_COLUMNS
from tickline.session import run_dir
from tickline.sources.jdbc import jdbc_append_stream
from tickline.sources.log import topic_source
from tickline.sources.sinks import parquet_append_sink, start, table_exists
from tickline.sources.versions import VersionWriter, committed_versions, read_newest
from tickline.streaming.runner import AVAILABLE_NOW, run_to_end

POSITION = ("topic", "partition", "offset")
#: Log positions as runs without gaps: from offset ``first`` to ``last``, both included.
INTERVALS = StructType([FEED_LOG["topic"], FEED_LOG["partition"], StructField("first", LongType()), StructField("last", LongType())])
#: Offsets that are searched for runs at a time, which bounds what one topic-partition costs a task.
RUN_SPAN = 1 << 20


def archive_rows(messages: DataFrame) -> DataFrame:
    """One row in the archive schema per message."""
    return decode_ticks(messages, ARCHIVE_TICK)


def start_archive(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every decoded tick message to the Parquet table ``table``."""
    return parquet_append_sink(archive_rows(messages), table, checkpoint, trigger)


def start_archive_jdbc(messages: DataFrame, url: str, table: str, checkpoint: str,
                       properties: dict | None = None, trigger: dict | None = None,
                       nan_to_null: bool = False) -> StreamingQuery:
    """Append every decoded tick message to the SQL table ``table`` over JDBC.

    Databases without NaN refuse a NaN price; ``nan_to_null`` stores null instead.
    """
    return jdbc_append_stream(archive_rows(messages), url, table, checkpoint, properties, trigger, nan_to_null)


def offset_runs(positions: DataFrame) -> DataFrame:
    """``positions`` as INTERVALS; each run ends at a gap, or where a span of offsets does."""
    span = floor_to(F.col("offset"), RUN_SPAN)
    nth = F.row_number().over(Window.partitionBy("topic", "partition", "_span").orderBy("offset"))
    runs = positions.select(*POSITION).distinct().withColumn("_span", span).withColumn("_run", F.col("offset") - nth)
    return runs.groupBy("topic", "partition", "_span", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).select(
        *INTERVALS.fieldNames())


def joined_intervals(intervals: DataFrame) -> DataFrame:
    """``intervals`` with those that touch or overlap made one."""
    earlier = Window.partitionBy("topic", "partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy("topic", "partition").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("first") > F.max("last").over(earlier) + 1, F.lit(True)).cast("long")
    numbered = intervals.withColumn("_opens", opens).withColumn("_nth", F.sum("_opens").over(until))
    return numbered.groupBy("topic", "partition", "_nth").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_nth")


def without_positions(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Rows whose log position lies in none of ``intervals``."""
    held = intervals.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "first", "last")
    inside = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & F.col("offset").between(F.col("first"), F.col("last"))
    return rows.join(held, inside, "left_anti")


def merge_positions(batch: DataFrame, table: str) -> None:
    """Insert the rows of ``batch`` whose log position ``table`` does not hold yet.

    Beside the rows, the table keeps which positions it holds, as intervals of
    offsets; a log read without gaps is one interval per topic-partition. So a
    batch reads a few intervals, however long the history is. Each merge
    writes a folder of its own. If one fails before its intervals are
    published, the next finds its rows in that folder and adds the others.
    """
    spark = batch.sparkSession
    stored = f"{table}/_intervals"
    number = max(committed_versions(spark, stored), default=-1) + 1
    intervals = read_newest(spark, stored, INTERVALS)
    folder = f"{table}/merge={number}"
    fresh = without_positions(batch.dropDuplicates(list(POSITION)), intervals)
    if table_exists(spark, folder):
        begun = run_dir(spark, "begun-merge")
        spark.read.parquet(folder).select(*POSITION).write.parquet(begun)
        fresh = fresh.join(spark.read.parquet(begun), list(POSITION), "left_anti")
    fresh.sortWithinPartitions(*POSITION).write.mode("append").parquet(folder)
    added = offset_runs(spark.read.schema(batch.schema).parquet(folder))
    merged = joined_intervals(intervals.union(added)).coalesce(1)
    VersionWriter(spark, stored).publish(merged.write.parquet, number)


def position_rows(messages: DataFrame) -> DataFrame:
    """Decoded rows with their log position."""
    return decode_ticks(messages, ARCHIVE_TICK, keep=POSITION)


def start_position_merge(messages: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch into ``table`` keyed by log position."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_positions(batch, table)

    return start(position_rows(messages).writeStream.foreachBatch(merge), checkpoint, trigger)


def start_legacy_archive_jdbc(messages: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
                              map_fields: bool = True, trigger: dict | None = None, nan_to_null: bool = False) -> StreamingQuery:
    """Append ``topic1`` raw assets in the legacy schema to a SQL table of their own, at least once."""
    legacy = decode_legacy(messages.where(F.col("topic") == "topic1"), map_fields)
    return jdbc_append_stream(legacy, url, table, checkpoint, properties, trigger, nan_to_null)


def start_legacy_archive(messages: DataFrame, table: str, checkpoint: str, map_fields: bool = True,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append ``topic1`` raw assets in the legacy schema to their own table."""
    legacy = decode_legacy(messages.where(F.col("topic") == "topic1"), map_fields)
    return parquet_append_sink(legacy, table, checkpoint, trigger)


def archive_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Archive every tick message of the log into a new history table and read it back."""
    folder = run_dir(spark, "archive_ticks")
    messages = topic_source(spark, root, tick_topics_only=True)
    run_to_end(start_archive(messages, f"{folder}/table", f"{folder}/checkpoint", AVAILABLE_NOW))
    return spark.read.schema(ARCHIVE_TICK).parquet(f"{folder}/table").select(*ARCHIVE_COLUMNS)


def archive_ticks_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """Archive tick messages keyed by log position into a new table and read it back."""
    folder = run_dir(spark, "archive_ticks_exactly_once")
    messages = topic_source(spark, root, tick_topics_only=True)
    run_to_end(start_position_merge(messages, f"{folder}/table", f"{folder}/checkpoint", AVAILABLE_NOW))
    schema = position_rows(topic_source(spark, root, streaming=False)).schema
    if not table_exists(spark, f"{folder}/table"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/table").select(*schema.fieldNames())


def _legacy(spark: SparkSession, root: str, name: str, map_fields: bool) -> DataFrame:
    folder = run_dir(spark, name)
    messages = topic_source(spark, root, topics=["topic1"])
    run_to_end(start_legacy_archive(messages, f"{folder}/table", f"{folder}/checkpoint", map_fields, AVAILABLE_NOW))
    schema = decode_legacy(topic_source(spark, root, streaming=False), map_fields).schema
    return spark.read.schema(schema).parquet(f"{folder}/table").select(*LEGACY_COLUMNS)


def archive_legacy_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Archive ``topic1`` in the legacy schema, mapping the API's names and number texts."""
    return _legacy(spark, root, "archive_legacy_ticks", map_fields=True)


def archive_legacy_unmapped(spark: SparkSession, root: str) -> DataFrame:
    """Archive ``topic1`` decoded literally under the legacy names."""
    return _legacy(spark, root, "archive_legacy_unmapped", map_fields=False)


_DOUBLES = ("supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr")
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
_DECIMAL_RE = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"

# Messages of the log with their decodable JSON object ``j`` (null when not one object).
_MESSAGES_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", value, try(decode(value)) AS txt FROM feed_log
), x AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM m
)
"""


def _long(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{key}') AS BIGINT) END")


def _double(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN {_NUMBER_TYPES} "
            f"THEN CAST(json_extract_string(j, '$.{key}') AS DOUBLE) END")


def _number_or_text(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN {_NUMBER_TYPES} "
            f"THEN CAST(json_extract_string(j, '$.{key}') AS DOUBLE) "
            f"WHEN json_type(j, '$.{key}') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.{key}'), "
            f"'{_DECIMAL_RE}') THEN CAST(trim(json_extract_string(j, '$.{key}')) AS DOUBLE) END")


def _text(key: str) -> str:
    return f"json_extract_string(j, '$.{key}')"


_ARCHIVE_COLUMNS_SQL = ", ".join(
    [f"{_long('timestamp')} AS timestamp"]
    + [f"{_text(k)} AS {k}" for k in ("id", "asset_rank", "symbol", "name")]
    + [f"{_double(k)} AS {k}" for k in _DOUBLES]
    + [f"{_text('explorer')} AS explorer"]
)
_TICK_TOPICS = "topic NOT IN ('topic1', 'topic2', 'topic3')"

# One decoded row per tick message.
ARCHIVE_TICKS_SQL = _MESSAGES_SQL + f"SELECT {_ARCHIVE_COLUMNS_SQL} FROM x WHERE {_TICK_TOPICS}"

# One decoded row per log position of a tick message.
ARCHIVE_TICKS_EXACTLY_ONCE_SQL = _MESSAGES_SQL + f"""
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", {_ARCHIVE_COLUMNS_SQL}
FROM x WHERE {_TICK_TOPICS}
"""

_LEGACY_KEYS = (("supply", "supply"), ("max_supply", "maxSupply"), ("market_cap_usd", "marketCapUsd"),
                ("volume_usd_24hr", "volumeUsd24Hr"), ("price_usd", "priceUsd"),
                ("change_percent_24hr", "changePercent24Hr"), ("vwap_24hr", "vwap24Hr"))

# topic1 raw assets in the legacy schema, names mapped and number texts converted.
ARCHIVE_LEGACY_TICKS_SQL = _MESSAGES_SQL + "SELECT " + ", ".join(
    [f"{_text('timestamp')} AS timestamp", f"{_text('id')} AS asset_id", f"{_text('rank')} AS asset_rank",
     f"{_text('symbol')} AS symbol", f"{_text('name')} AS name"]
    + [f"{_number_or_text(src)} AS {dst}" for dst, src in _LEGACY_KEYS]
    + [f"{_text('explorer')} AS explorer"]
) + " FROM x WHERE topic = 'topic1'"

# topic1 raw assets decoded literally under the legacy names.
ARCHIVE_LEGACY_UNMAPPED_SQL = _MESSAGES_SQL + "SELECT " + ", ".join(
    [f"{_text(k)} AS {k}" for k in ("timestamp", "asset_id", "asset_rank", "symbol", "name")]
    + [f"{_double(dst)} AS {dst}" for dst, _ in _LEGACY_KEYS]
    + [f"{_text('explorer')} AS explorer"]
) + " FROM x WHERE topic = 'topic1'"
