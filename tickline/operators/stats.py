"""Price statistics over ticks: per asset, per event-time window, per trailing range.

Every statistic here is the same three measures over a group of ticks: the
unweighted mean and the maximum of ``priceUsd`` and the sum of
``volumeUsd24Hr``. Nulls are skipped, a group with no non-null input gives
null, and one NaN price makes both the mean and the maximum NaN.

``volumeUsd24Hr`` is itself a rolling 24-hour figure, so its sum over a group
adds up snapshots: it grows with the polling rate and is not the volume
traded in the group's period. It is kept because it is what the report has
always shown.

All groupings are hash aggregates with a partial aggregate before the
shuffle, so a hot asset costs one partial row per task, not a skewed task.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.time import duration_ms, event_time, floor_to

# Output names of the report measures, in report order: mean, max, sum.
REPORT_NAMES = ("average_price", "max_price", "total_volume")
# Output names of the window measures, in window order: mean, sum, max.
WINDOW_NAMES = ("avg_price_USD", "total_volume_USD", "max_price_USD")

DEFAULT_LOOKBACK_MS = 15 * 60_000
DEFAULT_WINDOW = "2 minutes"


def report_measures(price: str = "priceUsd", volume: str = "volumeUsd24Hr") -> list[Column]:
    """Mean price, maximum price and summed volume, under the report's names."""
    return [
        F.avg(price).alias("average_price"),
        F.max(price).alias("max_price"),
        F.sum(volume).alias("total_volume"),
    ]


def window_measures(price: str = "priceUsd", volume: str = "volumeUsd24Hr") -> list[Column]:
    """Mean price, summed volume and maximum price, under the live statistics' names."""
    return [
        F.avg(price).alias("avg_price_USD"),
        F.sum(volume).alias("total_volume_USD"),
        F.max(price).alias("max_price_USD"),
    ]


def asset_stats(ticks: DataFrame, keys=("id",)) -> DataFrame:
    """Report measures per group of ``keys``; a null key forms its own group."""
    return ticks.groupBy(*keys).agg(*report_measures())


def time_range(ticks: DataFrame, start_ms: int, end_ms: int, column: str = "timestamp") -> DataFrame:
    """Ticks with ``start_ms <= column <= end_ms``; null times are dropped.

    The bounds are literals, so the filter reaches the Parquet or JDBC scan.
    """
    return ticks.where(F.col(column).between(F.lit(int(start_ms)), F.lit(int(end_ms))))


def now_ms() -> int:
    """The current time as epoch milliseconds, read once."""
    return int(time.time() * 1000)


def trailing_range(ticks: DataFrame, lookback=DEFAULT_LOOKBACK_MS, as_of: int | None = None,
                   column: str = "timestamp") -> DataFrame:
    """Ticks in the ``lookback`` up to ``as_of`` (epoch ms), both bounds inclusive.

    ``as_of`` defaults to the clock, read once, so one run uses one instant.
    """
    end = now_ms() if as_of is None else int(as_of)
    return time_range(ticks, end - duration_ms(lookback), end, column)


def trailing_report(ticks: DataFrame, as_of: int | None = None, lookback=DEFAULT_LOOKBACK_MS,
                    key: str = "id") -> DataFrame:
    """Report measures per ``key`` over the trailing ``lookback`` up to ``as_of``."""
    return asset_stats(trailing_range(ticks, lookback, as_of), (key,))


def latest_time(ticks: DataFrame, column: str = "timestamp") -> int | None:
    """The greatest value of ``column``: one scalar aggregate, used as a default run time."""
    return ticks.agg(F.max(column)).first()[0]


def backfill_trailing_reports(ticks: DataFrame, step=DEFAULT_LOOKBACK_MS, lookback=DEFAULT_LOOKBACK_MS,
                              key: str = "id", column: str = "timestamp") -> DataFrame:
    """The trailing report at every run time that is a multiple of ``step``.

    A tick at ``t`` serves the run times in ``[t, t + lookback]``; each tick is
    expanded to those few run times and the expanded rows are grouped by run
    time and key, so the whole history is read once.
    """
    step_ms, back_ms = duration_ms(step), duration_ms(lookback)
    t = F.col(column)
    first = F.try_add(t, F.pmod(F.lit(step_ms) - F.pmod(t, F.lit(step_ms)), F.lit(step_ms)))
    last = floor_to(F.try_add(t, F.lit(back_ms)), step_ms)
    runs = F.when(first <= last, F.sequence(first, last, F.lit(step_ms)))
    expanded = ticks.where(t.isNotNull()).select(
        F.explode(runs).alias("as_of"), key, "priceUsd", "volumeUsd24Hr"
    )
    return asset_stats(expanded, ("as_of", key))


def window_bounds(epoch: Column, duration_ms_: int) -> tuple[Column, Column]:
    """Start and end (epoch units) of the epoch-aligned tumbling window holding ``epoch``."""
    start = floor_to(epoch, duration_ms_)
    return start, F.try_add(start, F.lit(duration_ms_))


def window_stats(ticks: DataFrame, duration=DEFAULT_WINDOW, keys=("id",), column: str = "timestamp",
                 epoch_unit: str = "ms") -> DataFrame:
    """Window measures per key and epoch-aligned tumbling ``[start, end)`` window.

    Ticks with a null time are dropped and empty windows are not emitted. A
    bound that its type cannot hold is null.
    With ``epoch_unit="ms"`` the bounds are timestamps. With ``"s"`` the epoch
    long is read as seconds, as a consumer that casts it straight to a
    timestamp does, and the bounds stay longs in the column's own units.
    """
    size = duration_ms(duration) if epoch_unit == "ms" else duration_ms(duration) // 1000
    epoch = F.col(column)
    start, _ = window_bounds(epoch, size)
    end = F.try_add("_start", F.lit(size))
    framed = ticks.where(epoch.isNotNull()).withColumn("_start", start)
    out = framed.groupBy(*keys, "_start").agg(*window_measures())
    if epoch_unit == "ms":
        bounds = [event_time(F.col("_start")).alias("window_start"),
                  event_time(end).alias("window_end")]
    else:
        bounds = [F.col("_start").alias("window_start"), end.alias("window_end")]
    return out.select(*keys, *bounds, *WINDOW_NAMES)
