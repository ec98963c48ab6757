"""Jobs over captured spot-price responses (``spot_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import asof, spot
from tickline.plans.history import history
from tickline.schemas import SPOT_RESPONSES
from tickline.sources.tables import read_table

SPOT = "spot_responses"


def spot_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each spot-price body as JSON, or the fixed error object."""
    return spot.spot_payloads(read_table(spark, root, SPOT, SPOT_RESPONSES))


def spot_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every parseable line of every successful spot-price body."""
    return spot.spot_json_lines(read_table(spark, root, SPOT, SPOT_RESPONSES))


def spot_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Typed base, currency and amount of every parsed spot-price object."""
    return spot.spot_quotes(read_table(spark, root, SPOT, SPOT_RESPONSES))


def spot_price_check(spark: SparkSession, root: str) -> DataFrame:
    """Each spot price in US dollars beside the latest archived price of its symbol."""
    quotes = spot.spot_quotes(read_table(spark, root, SPOT, SPOT_RESPONSES), dollars_only=True)
    return asof.spot_price_check(quotes, history(spark, root))


_DECIMAL_RE = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
_AMOUNT = "'$.data.amount'"

# Typed base, currency and amount of every parsed spot-price object, line by line.
SPOT_QUOTES_SQL = f"""
WITH l AS (
  SELECT request_id, fetched_at, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
  FROM (SELECT request_id, fetched_at, string_split_regex(body, '\\r\\n|\\r|\\n') AS parts
        FROM spot_responses WHERE status = 200 AND body IS NOT NULL)
), j AS (
  SELECT * FROM l WHERE line <> '' AND json_valid(line) AND json_type(line, '$.data') = 'OBJECT'
)
SELECT request_id, CAST(line_no AS INTEGER) AS line_no, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       json_extract_string(line, '$.data.base') AS base, json_extract_string(line, '$.data.currency') AS currency,
       CASE WHEN json_type(line, {_AMOUNT}) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
            THEN CAST(json_extract_string(line, {_AMOUNT}) AS DOUBLE)
            WHEN json_type(line, {_AMOUNT}) = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(line, {_AMOUNT}), '{_DECIMAL_RE}')
            THEN CAST(trim(json_extract_string(line, {_AMOUNT})) AS DOUBLE) END AS amount
FROM j
"""

# Each US-dollar price with the latest usable tick of every asset with its symbol up to that moment.
SPOT_PRICE_CHECK_SQL = f"""
WITH quotes AS ({SPOT_QUOTES_SQL}
  WHERE json_type(line, '$.data.base') = 'VARCHAR' AND json_type(line, '$.data.currency') = 'VARCHAR'
), ticks AS (
  SELECT DISTINCT id, symbol, timestamp, priceUsd FROM tick_archive
  WHERE id IS NOT NULL AND isfinite(priceUsd) AND priceUsd > 0 AND timestamp >= 100000000000
), found AS (
  SELECT request_id, line_no, id, symbol, amount, max({{'at': timestamp, 'price': priceUsd}}) AS tick
  FROM quotes JOIN ticks ON symbol = base AND timestamp <= epoch_us(fetched_at) // 1000
  WHERE currency = 'USD' AND amount IS NOT NULL GROUP BY ALL
)
SELECT request_id, line_no, id, symbol, amount AS spot_price, tick.at AS tick_timestamp, tick.price AS feed_price,
       (amount - tick.price) / tick.price * 100 AS difference_percent FROM found
"""
