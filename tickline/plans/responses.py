"""Jobs over captured single-asset poll responses (``asset_responses``).

Ingestion validates every response on its own, publishes each accepted one
as a tick message on the topic of the requested asset, and quarantines the
rest with a reason. The other jobs report on the same classification, or
follow the accepted ticks into the statistics the downstream jobs compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import responses as resp
from tickline.operators import stats
from tickline.schemas import ASSET_RESPONSES
from tickline.sources.log import topic_sink
from tickline.sources.tables import read_table

RESPONSES = "asset_responses"


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Every captured response with its parsed payload and rejection reason."""
    return resp.classify_responses(read_table(spark, root, RESPONSES, ASSET_RESPONSES))


def ingest_asset_responses(spark: SparkSession, root: str) -> DataFrame:
    """``request_id, topic, value`` tick messages for every accepted response."""
    return resp.tick_messages(classified(spark, root))


def rejected_asset_responses(spark: SparkSession, root: str) -> DataFrame:
    """``request_id, asset, reason`` for every response ingestion refuses."""
    return resp.rejected_responses(classified(spark, root))


def response_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticks in the history-table schema for every accepted response."""
    return resp.response_ticks(classified(spark, root))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refused responses per requested asset, UTC day of capture and reason."""
    return resp.rejection_summary(classified(spark, root))


def response_latency(spark: SparkSession, root: str) -> DataFrame:
    """Delay from envelope time to capture of accepted responses, per asset and UTC day."""
    return resp.poll_latency(classified(spark, root))


def end_to_end_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-topic 2-minute window statistics of the accepted responses' ticks."""
    ticks = resp.response_ticks(classified(spark, root))
    return stats.window_stats(ticks, "2 minutes", ("topic",))


def response_trailing_report(spark: SparkSession, root: str, as_of: int | None = None,
                             lookback_ms: int = 900_000) -> DataFrame:
    """Trailing 15-minute report per payload id over the accepted responses'
    ticks, up to ``as_of`` (the latest accepted tick when not given)."""
    ticks = resp.response_ticks(classified(spark, root))
    if as_of is None:
        latest = stats.latest_time(ticks)
        as_of = stats.now_ms() if latest is None else int(latest)
    return stats.trailing_report(ticks, as_of, lookback_ms)


def run_ingest(spark: SparkSession, responses_path: str, log_folder: str, quarantine_folder: str) -> None:
    """Batch ingestion: publish accepted responses to the topic log and write
    refused ones, with their reasons, to the quarantine table.

    The classification is computed once and kept for both writes.
    """
    df = spark.read.schema(ASSET_RESPONSES).parquet(responses_path)
    tagged = resp.classify_responses(df).persist()
    try:
        topic_sink(resp.tick_messages(tagged), log_folder)
        resp.rejected_responses(tagged).write.mode("append").parquet(quarantine_folder)
    finally:
        tagged.unpersist()


_NUMERIC_KEYS = ("supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr")
_DECIMAL_RE = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
_INTEGER_RE = r"\s*[+-]?\d+\s*"


def _bad_number_sql(key: str) -> str:
    path = f"'$.data.{key}'"
    return (
        f"(coalesce(json_type(jd, {path}), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
        f"AND NOT (json_type(jd, {path}) = 'VARCHAR' "
        f"AND regexp_full_match(json_extract_string(jd, {path}), '{_DECIMAL_RE}')))"
    )


# Every single-asset response with the first reason that refuses it (null when accepted).
_CLASSIFIED_SQL = f"""
WITH r AS (
  SELECT request_id, asset, status, fetched_at,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM asset_responses
), e AS (
  SELECT *, CASE WHEN j IS NOT NULL AND json_type(j, '$.data') = 'OBJECT' THEN j END AS jd FROM r
), t AS (
  SELECT *,
    CASE WHEN jd IS NULL THEN NULL
         WHEN json_type(jd, '$.timestamp') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(jd, '$.timestamp') AS BIGINT)
         WHEN json_type(jd, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(jd, '$.timestamp'), '{_INTEGER_RE}')
           THEN TRY_CAST(trim(json_extract_string(jd, '$.timestamp')) AS BIGINT)
    END AS ts
  FROM e
), c AS (
  SELECT request_id, asset, fetched_at, jd, ts, CASE
    WHEN status IS NULL THEN 'request_failed'
    WHEN status <> 200 THEN 'http_status'
    WHEN jd IS NULL OR ts IS NULL THEN 'bad_envelope'
    WHEN json_extract(jd, '$.data.rank') IS NULL THEN 'missing_field'
    WHEN {" OR ".join(_bad_number_sql(k) for k in _NUMERIC_KEYS)} THEN 'bad_number'
  END AS reason
  FROM t
)
"""

# Refused responses with their first reason.
REJECTED_ASSET_RESPONSES_SQL = _CLASSIFIED_SQL + "SELECT request_id, asset, reason FROM c WHERE reason IS NOT NULL"

# Refused responses per requested asset, UTC day of capture and reason.
REJECTION_SUMMARY_SQL = _CLASSIFIED_SQL + """
SELECT asset, DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000.0) AS INTEGER) AS day, reason,
       count(*) AS responses
FROM c WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""


def _number_sql(doc: str, path: str) -> str:
    """DuckDB: double of a JSON number or decimal-number text at ``path`` of ``doc``."""
    return (
        f"CASE WHEN json_type({doc}, {path}) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
        f"THEN CAST(json_extract_string({doc}, {path}) AS DOUBLE) "
        f"WHEN json_type({doc}, {path}) = 'VARCHAR' AND regexp_full_match(json_extract_string({doc}, {path}), "
        f"'{_DECIMAL_RE}') THEN CAST(trim(json_extract_string({doc}, {path})) AS DOUBLE) END"
    )


_TICK_COLUMNS_SQL = ", ".join(
    ["ts AS timestamp"]
    + [f"json_extract_string(jd, '$.data.{src}') AS {dst}"
       for src, dst in (("id", "id"), ("rank", "asset_rank"), ("symbol", "symbol"), ("name", "name"))]
    + [f"{_number_sql('jd', repr('$.data.' + k))} AS {k}" for k in _NUMERIC_KEYS]
    + ["json_extract_string(jd, '$.data.explorer') AS explorer"]
)

# Typed ticks of accepted responses.
RESPONSE_TICKS_SQL = _CLASSIFIED_SQL + f"""
SELECT request_id, asset AS topic, {_TICK_COLUMNS_SQL} FROM c WHERE reason IS NULL
"""

_ACCEPTED_TICKS_SQL = _CLASSIFIED_SQL + f", k AS (SELECT asset AS topic, {_TICK_COLUMNS_SQL} FROM c WHERE reason IS NULL)"

# Per-topic 2-minute window measures of accepted responses' ticks.
END_TO_END_WINDOW_STATS_SQL = _ACCEPTED_TICKS_SQL + """
SELECT topic, make_timestamp(w * 120000000) AS window_start, make_timestamp((w + 1) * 120000000) AS window_end,
       avg(priceUsd) AS avg_price_USD, sum(volumeUsd24Hr) AS total_volume_USD, max(priceUsd) AS max_price_USD
FROM (SELECT *, CAST(floor(timestamp / 120000.0) AS BIGINT) AS w FROM k) GROUP BY topic, w
"""

# Trailing 15-minute report per payload id at the latest accepted tick.
RESPONSE_TRAILING_REPORT_SQL = _ACCEPTED_TICKS_SQL + """
SELECT id, avg(priceUsd) AS average_price, max(priceUsd) AS max_price, sum(volumeUsd24Hr) AS total_volume
FROM k WHERE timestamp BETWEEN (SELECT max(timestamp) FROM k) - 900000 AND (SELECT max(timestamp) FROM k)
GROUP BY id
"""

# Refused responses per requested asset and reason over the whole capture.
LIVE_REJECTION_COUNTS_SQL = _CLASSIFIED_SQL + """
SELECT asset, reason, count(*) AS responses FROM c WHERE reason IS NOT NULL GROUP BY 1, 2
"""

# Delay from envelope time to capture of accepted responses, per requested asset and UTC day.
RESPONSE_LATENCY_SQL = _CLASSIFIED_SQL + """
SELECT asset, DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000.0) AS INTEGER) AS day,
       count(*) AS responses, avg(epoch_us(fetched_at) // 1000 - ts) AS avg_lag_ms,
       max(epoch_us(fetched_at) // 1000 - ts) AS max_lag_ms
FROM c WHERE reason IS NULL GROUP BY 1, 2
"""
