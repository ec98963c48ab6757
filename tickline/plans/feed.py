"""Batch reports over the topic log ``feed_log`` and its match with the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import decode, feed
from tickline.plans.history import history
from tickline.sources.log import topic_source
from tickline.sources.tables import read_table

LOG = "feed_log"


def log(spark: SparkSession, root: str, tick_topics_only: bool = False) -> DataFrame:
    """The topic log under ``root`` as a batch table."""
    return topic_source(spark, root, LOG, tick_topics_only=tick_topics_only, streaming=False)


def feed_corrupt_messages(spark: SparkSession, root: str) -> DataFrame:
    """Tick messages that cannot be decoded at all, with the reason."""
    return decode.corrupt_messages(log(spark, root, tick_topics_only=True))


def write_corrupt_messages(spark: SparkSession, root: str, target: str) -> None:
    """Write the quarantined messages, value included, to a side table."""
    msgs = log(spark, root, tick_topics_only=True)
    keep = ("topic", "partition", "offset", "timestamp", "value")
    decode.corrupt_messages(msgs, keep).write.mode("append").parquet(target)


def late_feed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Tick messages that reached the log more than the watermark delay after their event time."""
    return feed.late_ticks(log(spark, root, tick_topics_only=True))


def feed_topic_volume(spark: SparkSession, root: str) -> DataFrame:
    """Hourly message and byte counts per topic."""
    return feed.topic_volume(log(spark, root))


def feed_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Offsets, counts and log times per topic-partition."""
    return feed.offset_ranges(log(spark, root))


def feed_repeated_messages(spark: SparkSession, root: str) -> DataFrame:
    """Values repeated within a topic, with their copy count."""
    return feed.repeated_messages(log(spark, root))


def feed_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Messages that each stream job has yet to read, per topic-partition, to spot stopped or slow jobs."""
    return feed.consumer_lag(read_table(spark, root, "stream_checkpoints"), log(spark, root))


def archive_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Tick messages against history rows per asset and UTC day."""
    return feed.reconciliation(log(spark, root, tick_topics_only=True), history(spark, root))


# Messages that each stream job has yet to read, per topic-partition.
FEED_CONSUMER_LAG_SQL = """
WITH newest AS (
  SELECT job, max(batch_id) AS batch_id FROM (
    SELECT job, batch_id FROM stream_checkpoints WHERE log = 'offsets'
    INTERSECT SELECT job, batch_id FROM stream_checkpoints WHERE log = 'commits') GROUP BY job
), sources AS (
  SELECT job, batch_id, unnest(string_split(content, chr(10))[3:]) AS source
  FROM stream_checkpoints JOIN newest USING (job, batch_id) WHERE log = 'offsets'
), topics AS (
  SELECT job, batch_id, unnest(map_entries(CAST(CAST(source AS JSON) AS MAP(VARCHAR, MAP(VARCHAR, BIGINT))))) AS t
  FROM sources WHERE source LIKE '{%'
), parts AS (
  SELECT job, batch_id, t.key AS topic, unnest(map_entries(t.value)) AS p FROM topics
), committed AS (
  SELECT job, topic, CAST(p.key AS INTEGER) AS partition, batch_id, min(p.value) AS committed_offset
  FROM parts GROUP BY ALL
), ends AS (
  SELECT topic, partition, max("offset") + 1 AS end_offset FROM feed_log GROUP BY ALL
)
SELECT job, topic, partition, batch_id, committed_offset, end_offset,
       greatest(coalesce(end_offset - committed_offset, 0), 0) AS lag
FROM committed LEFT JOIN ends USING (topic, partition)
"""

# Hourly message and byte counts per topic.
FEED_TOPIC_VOLUME_SQL = """
SELECT topic, make_timestamp(epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) AS hour_start,
       count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes
FROM feed_log GROUP BY 1, 2
"""

# Offsets, counts and log times per topic-partition.
FEED_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
       make_timestamp(epoch_us(min(timestamp))) AS first_time, make_timestamp(epoch_us(max(timestamp))) AS last_time
FROM feed_log GROUP BY 1, 2
"""

# Values repeated within a topic.
FEED_REPEATED_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies, make_timestamp(epoch_us(min(timestamp))) AS first_time
FROM feed_log WHERE value IS NOT NULL GROUP BY topic, value HAVING count(*) >= 2
"""

# Tick messages with their text, decodable JSON object, event time and id.
_TICK_MESSAGES_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", timestamp AS log_time, value, try(decode(value)) AS txt
  FROM feed_log WHERE topic NOT IN ('topic1', 'topic2', 'topic3')
), d AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM m
), x AS (
  SELECT *,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS event_ms,
    json_extract_string(j, '$.id') AS id
  FROM d
)
"""

# Tick messages logged more than two minutes after their event time.
LATE_FEED_TICKS_SQL = _TICK_MESSAGES_SQL + """
SELECT topic, "partition", "offset", event_ms, epoch_us(log_time) // 1000 - event_ms AS lag_ms
FROM x WHERE event_ms IS NOT NULL AND epoch_us(log_time) // 1000 - event_ms > 120000
"""

# Tick messages that are empty or not one JSON object.
FEED_CORRUPT_MESSAGES_SQL = _TICK_MESSAGES_SQL + """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty' ELSE 'malformed' END AS reason
FROM x WHERE j IS NULL
"""

# Tick messages against history rows per asset and UTC day.
ARCHIVE_FEED_RECONCILIATION_SQL = _TICK_MESSAGES_SQL + """
, both_sides AS (
  SELECT id, event_ms AS t, 1 AS f, 0 AS a FROM x
  UNION ALL
  SELECT id, timestamp AS t, 0 AS f, 1 AS a FROM tick_archive
)
SELECT id, DATE '1970-01-01' + CAST(floor(t / 86400000.0) AS INTEGER) AS day,
       sum(f) AS feed_ticks, sum(a) AS archive_rows, sum(a) - sum(f) AS difference
FROM both_sides WHERE id IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
"""
