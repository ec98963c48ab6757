"""Reports over the tick history table: copies, quality counts, gaps, latest ticks, quantiles.

The archiver appends at least once, so the history may hold repeated rows,
rows that arrived late, null or second-based timestamps and NaN prices.
These reports find and measure such rows without changing the table.

Every report is built from hash aggregates with partial aggregation, so a
hot asset or a block of many copies costs one partial row per task rather
than one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.time import MAX_MICROSECONDS, floor_to, utc_day_of_ms
from tickline.schemas import ARCHIVE_COLUMNS

# Timestamps below this many ms (before 1973) are taken to be epoch seconds.
SECONDS_TIMESTAMP_LIMIT = 100_000_000_000
DEFAULT_GAP_MS = 900_000


def copies(ticks: DataFrame, columns=ARCHIVE_COLUMNS) -> DataFrame:
    """Each distinct row once, with ``copies``, the number of rows equal to it.

    Rows are equal when every column is equal, a null equal to a null and
    NaN to NaN; an all-null row is one distinct row like any other.
    """
    return ticks.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def quality_report(ticks: DataFrame) -> DataFrame:
    """Per asset id: rows, null and second-based timestamps, null and NaN prices, repeats.

    The distinct rows are counted first and then summed per id, so the
    second aggregate reads one row per distinct tick.
    """
    distinct_rows = copies(ticks)
    n = F.col("copies")
    ts, price = F.col("timestamp"), F.col("priceUsd")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    return distinct_rows.groupBy("id").agg(
        F.sum(n).alias("rows"),
        rows_where(ts.isNull()).alias("null_timestamp_rows"),
        rows_where(ts.isNotNull() & (ts < SECONDS_TIMESTAMP_LIMIT)).alias("seconds_timestamp_rows"),
        rows_where(price.isNull()).alias("null_price_rows"),
        rows_where(F.isnan(price)).alias("nan_price_rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
    )


def tick_gaps(ticks: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Stretches longer than ``gap_ms`` between consecutive distinct tick times of an asset.

    Times are first reduced to the least and greatest time per asset and
    ``gap_ms``-wide bucket. Two times in one bucket are less than ``gap_ms``
    apart, so a gap always runs from one non-empty bucket's greatest time to
    the next non-empty bucket's least time. The ordered pass per asset then
    reads one row per bucket, a number bounded by the time span and not by
    how many ticks the asset has.
    """
    t = F.col("timestamp")
    known = ticks.where(F.col("id").isNotNull() & t.isNotNull()).select("id", "timestamp")
    buckets = known.groupBy("id", floor_to(t, gap_ms).alias("_bucket")).agg(
        F.min(t).alias("_lo"), F.max(t).alias("_hi")
    )
    prev_hi = F.lag("_hi").over(Window.partitionBy("id").orderBy("_bucket"))
    paired = buckets.withColumn("gap_start", prev_hi).withColumnRenamed("_lo", "gap_end")
    # A length that a long cannot hold is null.
    gaps = paired.withColumn("gap_length_ms", F.try_subtract("gap_end", "gap_start"))
    gaps = gaps.where(F.coalesce(F.col("gap_length_ms") > gap_ms, F.col("gap_start") < F.col("gap_end")))
    return gaps.select("id", "gap_start", "gap_end", "gap_length_ms")


def latest_snapshot(ticks: DataFrame) -> DataFrame:
    """The row with the greatest timestamp of each asset, all columns as stored.

    Rows with a null id or timestamp are ignored. Among rows sharing the
    greatest timestamp the greatest row (column by column) is kept, so the
    result is deterministic.
    """
    known = ticks.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    others = [c for c in ARCHIVE_COLUMNS if c != "id"]
    latest = known.groupBy("id").agg(F.max(F.struct(*others)).alias("_row"))
    return latest.select(*[F.col("id") if c == "id" else F.col("_row")[c].alias(c) for c in ARCHIVE_COLUMNS])


def price_quantiles_by_day(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile price per asset and UTC day.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error
    is at most ``n / accuracy``; each result is a price from the group.
    """
    price = F.col("priceUsd")
    known = ticks.where(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull() & price.isNotNull() & ~F.isnan(price)
    )
    q = F.percentile_approx(price, [0.5, 0.95], accuracy)
    out = known.groupBy("id", utc_day_of_ms(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("prices"), q.alias("_q")
    )
    return out.select("id", "day", "prices", F.col("_q")[0].alias("p50_price"), F.col("_q")[1].alias("p95_price"))


def daily_change(ticks: DataFrame) -> DataFrame:
    """Per asset and UTC day: the first and last recorded price by tick time,
    their change in percent, and the number of priced ticks.

    Rows with a null id or time, or a null or NaN price, are ignored. The
    first and last prices come from ``min`` and ``max`` of (time, price)
    pairs, which combine partially before the shuffle like any aggregate.
    """
    price = F.col("priceUsd")
    known = ticks.where(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull() & price.isNotNull() & ~F.isnan(price)
    )
    pair = F.struct(F.col("timestamp"), price)
    out = known.groupBy("id", utc_day_of_ms(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"), F.min(pair).alias("_first"), F.max(pair).alias("_last")
    )
    first, last = F.col("_first.priceUsd"), F.col("_last.priceUsd")
    change = F.when(first != 0, (last - first) / first * 100)
    return out.select("id", "day", "ticks", first.alias("first_price"), last.alias("last_price"),
                      change.alias("change_percent"))


def market_share_by_day(ticks: DataFrame) -> DataFrame:
    """Each asset's share of the total market capitalisation at the end of every UTC day with ticks.

    An asset's figure is that of its latest usable tick up to the day's end
    (the greatest at equal times), so it is carried forward over days without
    ticks. Ticks without id, with a market capitalisation that is missing,
    negative or not finite, or with a time that is out of range or written in
    seconds do not count. The share is null when the total is 0.
    """
    cap, ts = F.col("marketCapUsd"), F.col("timestamp")
    usable = ticks.where(F.col("id").isNotNull() & (cap >= 0) & (cap < float("inf"))
                         & ts.between(SECONDS_TIMESTAMP_LIMIT, MAX_MICROSECONDS // 1000))
    days = usable.groupBy("id", utc_day_of_ms(ts).alias("day")).agg(F.max(F.struct("timestamp", "marketCapUsd")).alias("last"))
    # Days are numbered, one row each, so that a figure is carried over days that exist only.
    calendar = days.select("day").distinct().withColumn("_nth", F.row_number().over(Window.orderBy("day")))
    calendar = calendar.withColumn("_days", F.count("*").over(Window.partitionBy()))
    following = F.lead("_nth").over(Window.partitionBy("id").orderBy("_nth"))
    until = F.coalesce(following, F.col("_days") + 1) - 1
    spans = days.join(calendar, "day").withColumn("_until", until)
    carried = spans.select("id", "last", F.explode(F.sequence("_nth", "_until")).alias("_nth")).join(calendar.select("_nth", "day"), "_nth")
    total = F.sum("last.marketCapUsd").over(Window.partitionBy("day"))
    return carried.select("day", "id", F.col("last.timestamp").alias("tick_timestamp"), F.col("last.marketCapUsd").alias("market_cap_usd"),
                          F.when(total > 0, F.col("last.marketCapUsd") / total * 100).alias("share_percent"))
