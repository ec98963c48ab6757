"""Batch reports over the tick history table ``tick_archive``.

Each job takes a session and the folder holding the tables, reads the
history with its fixed schema and returns the report as a DataFrame. The
SQL constants state the same results for DuckDB over the same tables; the
test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.time import MS_PER_DAY, utc_day_of_ms, utc_hour_of_ms
from tickline.operators import clean, quality, stats
from tickline.schemas import ARCHIVE_COLUMNS, ARCHIVE_TICK
from tickline.session import run_dir
from tickline.sources.tables import read_table

HISTORY = "tick_archive"
TRAILING_LOOKBACK_MS = 900_000
DAILY_LOOKBACK_MS = MS_PER_DAY


def history(spark: SparkSession, root: str) -> DataFrame:
    """The tick history table under ``root``."""
    return read_table(spark, root, HISTORY, ARCHIVE_TICK)


def default_as_of(ticks: DataFrame) -> int:
    """Run time for a report over a captured history: its latest tick time."""
    latest = stats.latest_time(ticks)
    return stats.now_ms() if latest is None else int(latest)


def trailing_report(spark: SparkSession, root: str, as_of: int | None = None,
                    lookback_ms: int = TRAILING_LOOKBACK_MS) -> DataFrame:
    """Per-asset mean and maximum price and summed volume over the trailing
    15 minutes up to ``as_of`` (the latest tick when not given)."""
    ticks = history(spark, root)
    run_time = default_as_of(ticks) if as_of is None else as_of
    return stats.trailing_report(ticks, run_time, lookback_ms)


def trailing_report_24h(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """The trailing report over a 24-hour lookback: a daily summary at any run time."""
    return trailing_report(spark, root, as_of, DAILY_LOOKBACK_MS)


def market_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's share of the market capitalisation at the end of every day."""
    return quality.market_share_by_day(history(spark, root))


def trailing_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The trailing 15-minute report at every quarter-hour run time of the history."""
    out = stats.backfill_trailing_reports(history(spark, root), TRAILING_LOOKBACK_MS, TRAILING_LOOKBACK_MS)
    return out.select("as_of", "id", *stats.REPORT_NAMES)


def asset_stats_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset report measures over every row of the history."""
    return stats.asset_stats(history(spark, root))


def asset_stats_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset report measures per UTC day of the tick time."""
    ticks = history(spark, root).where(F.col("timestamp").isNotNull())
    return stats.asset_stats(ticks.withColumn("day", utc_day_of_ms(F.col("timestamp"))), ("id", "day"))


def asset_stats_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset report measures per UTC hour of the tick time."""
    ticks = history(spark, root).where(F.col("timestamp").isNotNull())
    return stats.asset_stats(ticks.withColumn("hour_start", utc_hour_of_ms(F.col("timestamp"))), ("id", "hour_start"))


def archive_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of the live statistics: window measures per asset and 2-minute window."""
    return stats.window_stats(history(spark, root), "2 minutes", ("id",))


def archive_window_stats_6h(spark: SparkSession, root: str) -> DataFrame:
    """Window measures per asset and 6-hour window (00, 06, 12 and 18 UTC)."""
    return stats.window_stats(history(spark, root), "6 hours", ("id",))


def latest_asset_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The most recent recorded tick of each asset."""
    return quality.latest_snapshot(history(spark, root))


def approx_price_quantiles_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th-percentile price per asset and UTC day."""
    return quality.price_quantiles_by_day(history(spark, root))


def asset_daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and UTC day, first and last recorded price and their change in percent."""
    return quality.daily_change(history(spark, root))


def dedup_archive(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct history row once, with the number of copies the table holds."""
    return quality.copies(history(spark, root))


def write_dedup_archive(spark: SparkSession, root: str, target: str) -> None:
    """Write the deduplicated history as a new Parquet table; the original is untouched."""
    dedup_archive(spark, root).write.mode("errorifexists").parquet(target)


def clean_history(spark: SparkSession, root: str) -> DataFrame:
    """The clean tick history, written by UTC day into a new table and read back."""
    folder = run_dir(spark, "clean-history")
    clean.write_clean_history(history(spark, root), folder)
    return clean.read_clean_history(spark, folder).select("day", *ARCHIVE_COLUMNS)


def archive_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-asset data-quality counts for the history."""
    return quality.quality_report(history(spark, root))


def tick_gaps(spark: SparkSession, root: str, gap_ms: int = TRAILING_LOOKBACK_MS) -> DataFrame:
    """Stretches where an asset's ticks stop for longer than the report lookback."""
    return quality.tick_gaps(history(spark, root), gap_ms)


_MEASURES = "avg(priceUsd) AS average_price, max(priceUsd) AS max_price, sum(volumeUsd24Hr) AS total_volume"
_WINDOW_MEASURES = (
    "avg(priceUsd) AS avg_price_USD, sum(volumeUsd24Hr) AS total_volume_USD, max(priceUsd) AS max_price_USD"
)

# Per-asset measures over the whole history.
ASSET_STATS_HISTORY_SQL = f"SELECT id, {_MEASURES} FROM tick_archive GROUP BY id"

# Per-asset measures per UTC day of the epoch-ms tick time.
ASSET_STATS_BY_DAY_SQL = f"""
SELECT id, DATE '1970-01-01' + CAST(floor(timestamp / 86400000.0) AS INTEGER) AS day, {_MEASURES}
FROM tick_archive WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

# Per-asset measures per UTC hour of the epoch-ms tick time.
ASSET_STATS_BY_HOUR_SQL = f"""
SELECT id, make_timestamp(CAST(floor(timestamp / 3600000.0) AS BIGINT) * 3600000000) AS hour_start, {_MEASURES}
FROM tick_archive WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def _window_sql(size_ms: int) -> str:
    return f"""
SELECT id, make_timestamp(w * {size_ms * 1000}) AS window_start, make_timestamp((w + 1) * {size_ms * 1000}) AS window_end,
       {_WINDOW_MEASURES}
FROM (SELECT *, CAST(floor(timestamp / {size_ms}.0) AS BIGINT) AS w FROM tick_archive WHERE timestamp IS NOT NULL)
GROUP BY id, w
"""


# Window measures per asset and epoch-aligned 2-minute window.
ARCHIVE_WINDOW_STATS_SQL = _window_sql(120_000)
# Window measures per asset and epoch-aligned 6-hour window.
ARCHIVE_WINDOW_STATS_6H_SQL = _window_sql(21_600_000)


def _trailing_sql(lookback_ms: int) -> str:
    return f"""
SELECT id, {_MEASURES} FROM tick_archive
WHERE timestamp BETWEEN (SELECT max(timestamp) FROM tick_archive) - {lookback_ms}
                    AND (SELECT max(timestamp) FROM tick_archive)
GROUP BY id
"""


# Trailing 15-minute report at the latest tick time.
TRAILING_REPORT_SQL = _trailing_sql(TRAILING_LOOKBACK_MS)
# Trailing 24-hour report at the latest tick time.
TRAILING_REPORT_24H_SQL = _trailing_sql(DAILY_LOOKBACK_MS)

# Trailing 15-minute report at every quarter-hour run time.
TRAILING_REPORT_BACKFILL_SQL = f"""
WITH t AS (SELECT * FROM tick_archive WHERE timestamp IS NOT NULL),
runs AS (
  SELECT CAST(ceil(timestamp / 900000.0) AS BIGINT) * 900000 AS as_of, id, priceUsd, volumeUsd24Hr FROM t
  UNION ALL
  SELECT timestamp + 900000 AS as_of, id, priceUsd, volumeUsd24Hr FROM t WHERE timestamp % 900000 = 0
)
SELECT as_of, id, {_MEASURES} FROM runs GROUP BY as_of, id
"""

_ALL = ("timestamp, id, asset_rank, symbol, name, supply, maxSupply, marketCapUsd, volumeUsd24Hr, priceUsd, "
        "changePercent24Hr, vwap24Hr, explorer")

# First and last priced tick per asset and UTC day, and the change between them.
ASSET_DAILY_CHANGE_SQL = """
WITH t AS (SELECT id, CAST(floor(timestamp / 86400000.0) AS INTEGER) AS d, timestamp, priceUsd FROM tick_archive
           WHERE id IS NOT NULL AND timestamp IS NOT NULL AND priceUsd IS NOT NULL AND NOT isnan(priceUsd)),
g AS (SELECT id, d, count(*) AS ticks, min({'t': timestamp, 'p': priceUsd}) AS f, max({'t': timestamp, 'p': priceUsd}) AS l
      FROM t GROUP BY id, d)
SELECT id, DATE '1970-01-01' + d AS day, ticks, f.p AS first_price, l.p AS last_price,
       CASE WHEN f.p <> 0 THEN (l.p - f.p) / f.p * 100 END AS change_percent
FROM g
"""

# Each distinct row with its number of copies.
DEDUP_ARCHIVE_SQL = f"SELECT {_ALL}, count(*) AS copies FROM tick_archive GROUP BY {_ALL}"

# Per-asset quality counts.
ARCHIVE_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT {_ALL}, count(*) AS copies FROM tick_archive GROUP BY {_ALL})
SELECT id,
       sum(copies) AS "rows",
       sum(CASE WHEN timestamp IS NULL THEN copies ELSE 0 END) AS null_timestamp_rows,
       sum(CASE WHEN timestamp < 100000000000 THEN copies ELSE 0 END) AS seconds_timestamp_rows,
       sum(CASE WHEN priceUsd IS NULL THEN copies ELSE 0 END) AS null_price_rows,
       sum(CASE WHEN isnan(priceUsd) THEN copies ELSE 0 END) AS nan_price_rows,
       sum(copies) - count(*) AS repeated_rows
FROM d GROUP BY id
"""

# Gaps longer than 15 minutes between consecutive distinct tick times per asset.
TICK_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id, timestamp FROM tick_archive WHERE id IS NOT NULL AND timestamp IS NOT NULL),
p AS (SELECT id, lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM d)
SELECT id, gap_start, gap_end, gap_end - gap_start AS gap_length_ms FROM p WHERE gap_end - gap_start > 900000
"""

# Each asset's share of the market capitalisation per day, its latest figure carried forward.
MARKET_SHARE_BY_DAY_SQL = """
WITH u AS (
  SELECT id, timestamp AS ts, marketCapUsd AS cap, CAST(make_timestamp(timestamp * 1000) AS DATE) AS day FROM tick_archive
  WHERE id IS NOT NULL AND isfinite(marketCapUsd) AND marketCapUsd >= 0 AND timestamp BETWEEN 100000000000 AND 9223372036854775
), l AS (
  SELECT d.day, u.id, max({'ts': u.ts, 'cap': u.cap}) AS last
  FROM (SELECT DISTINCT day FROM u) d JOIN u ON u.day <= d.day GROUP BY d.day, u.id
)
SELECT day, id, last.ts AS tick_timestamp, last.cap AS market_cap_usd,
       CASE WHEN sum(last.cap) OVER (PARTITION BY day) > 0 THEN last.cap / sum(last.cap) OVER (PARTITION BY day) * 100 END AS share_percent
FROM l
"""

# Distinct usable rows with epoch seconds corrected, and their UTC day.
CLEAN_HISTORY_SQL = f"""
WITH fixed AS (
  SELECT * REPLACE (CASE WHEN timestamp BETWEEN 100000000 AND 99999999999 THEN timestamp * 1000 ELSE timestamp END AS timestamp) FROM tick_archive
)
SELECT DISTINCT DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER) AS day, {_ALL} FROM fixed
WHERE id IS NOT NULL AND timestamp BETWEEN 100000000000 AND 253402300799999
"""
