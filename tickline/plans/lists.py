"""Jobs over captured asset-list responses (``list_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import lists
from tickline.schemas import LIST_RESPONSES
from tickline.sources.log import topic_sink
from tickline.sources.tables import read_table

LISTS = "list_responses"


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Every list response with its parsed assets and rejection reason."""
    return lists.classify_lists(read_table(spark, root, LISTS, LIST_RESPONSES))


def split_feed(spark: SparkSession, root: str) -> DataFrame:
    """Three views of each qualifying list's first asset, as topic messages."""
    return lists.split_feed(classified(spark, root))


def rejected_list_responses(spark: SparkSession, root: str) -> DataFrame:
    """``request_id, reason`` for every list response the split feed refuses."""
    return lists.rejected_lists(classified(spark, root))


def first_asset_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote of each list's first asset."""
    return lists.first_asset_quotes(classified(spark, root))


def all_asset_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote of every asset in every list."""
    return lists.all_asset_quotes(classified(spark, root))


def list_snapshot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset statistics across every snapshot the lists carry."""
    return lists.list_snapshot_stats(classified(spark, root))


def run_split_feed(spark: SparkSession, responses_path: str, log_folder: str, quarantine_folder: str) -> None:
    """Batch split feed: publish the three views and write refused responses with reasons."""
    df = spark.read.schema(LIST_RESPONSES).parquet(responses_path)
    tagged = lists.classify_lists(df).persist()
    try:
        topic_sink(lists.split_feed(tagged), log_folder)
        lists.rejected_lists(tagged).write.mode("append").parquet(quarantine_folder)
    finally:
        tagged.unpersist()


_ASSET_KEYS = ("id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd",
               "changePercent24Hr", "vwap24Hr", "explorer")
_DECIMAL_RE = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"

# List responses with their envelope (when a JSON object) and its data array.
_LISTS_SQL = """
WITH r AS (
  SELECT request_id, status,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM list_responses
), e AS (
  SELECT *, CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN j END AS ja,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS ts
  FROM r
)
"""

_FIRST_HAS_ALL_KEYS = " AND ".join(f"json_extract(ja, '$.data[0].{k}') IS NOT NULL" for k in _ASSET_KEYS)

# List responses the split feed refuses, with the first reason.
REJECTED_LIST_RESPONSES_SQL = _LISTS_SQL + f"""
SELECT request_id, reason FROM (
  SELECT request_id, CASE
    WHEN status IS NULL THEN 'request_failed'
    WHEN status <> 200 THEN 'http_status'
    WHEN ja IS NULL THEN 'bad_envelope'
    WHEN json_array_length(ja, '$.data') = 0 THEN 'empty_list'
    WHEN json_type(ja, '$.data[0]') <> 'OBJECT' OR NOT ({_FIRST_HAS_ALL_KEYS}) THEN 'missing_field'
  END AS reason FROM e
) WHERE reason IS NOT NULL
"""

# Every object element of every list, with its position.
_ELEMENTS_SQL = _LISTS_SQL + """
, el AS (
  SELECT request_id, ts, i AS position, json_extract(ja, '$.data[' || i || ']') AS a
  FROM e, range(CAST(json_array_length(ja, '$.data') AS BIGINT)) AS t(i)
  WHERE ja IS NOT NULL
), o AS (SELECT * FROM el WHERE json_type(a) = 'OBJECT')
"""

_HAS_QUOTE_KEYS = ("json_extract(a, '$.name') IS NOT NULL AND json_extract(a, '$.symbol') IS NOT NULL "
                   "AND json_extract(a, '$.priceUsd') IS NOT NULL")
_QUOTE_SQL = ("json_extract_string(a, '$.name') AS name, json_extract_string(a, '$.symbol') AS symbol, "
              "json_extract_string(a, '$.priceUsd') AS priceUsd")

# Quote of each list's first asset.
FIRST_ASSET_QUOTES_SQL = _ELEMENTS_SQL + f"""
SELECT request_id, ts AS timestamp, {_QUOTE_SQL} FROM o
WHERE position = 0 AND ts IS NOT NULL AND {_HAS_QUOTE_KEYS}
"""

# Quote of every asset of every list.
ALL_ASSET_QUOTES_SQL = _ELEMENTS_SQL + f"""
SELECT request_id, CAST(position AS INTEGER) AS position, ts AS timestamp, {_QUOTE_SQL} FROM o
WHERE ts IS NOT NULL AND {_HAS_QUOTE_KEYS}
"""


def _number_sql(path: str) -> str:
    return (
        f"CASE WHEN json_type(a, '{path}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
        f"THEN CAST(json_extract_string(a, '{path}') AS DOUBLE) "
        f"WHEN json_type(a, '{path}') = 'VARCHAR' AND regexp_full_match(json_extract_string(a, '{path}'), "
        f"'{_DECIMAL_RE}') THEN CAST(trim(json_extract_string(a, '{path}')) AS DOUBLE) END"
    )


# Per-asset statistics across every snapshot carried by list responses.
LIST_SNAPSHOT_STATS_SQL = _ELEMENTS_SQL + f"""
SELECT id, count(*) AS snapshots, avg(p) AS average_price, max(p) AS max_price, sum(v) AS total_volume
FROM (SELECT json_extract_string(a, '$.id') AS id, {_number_sql('$.priceUsd')} AS p,
             {_number_sql('$.volumeUsd24Hr')} AS v FROM o)
GROUP BY id
"""
