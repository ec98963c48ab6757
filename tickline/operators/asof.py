"""Comparing spot prices with the latest archived price of the same symbol at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.time import MS_PER_HOUR, floor_to
from tickline.operators.quality import SECONDS_TIMESTAMP_LIMIT

KEYS = ("symbol", "id")


def priced_ticks(history: DataFrame) -> DataFrame:
    """``symbol, id, at, price`` of every tick with an id, a possible time and a usable price; repeats and lower prices at one time are dropped."""
    price = F.col("priceUsd")
    usable = history.where(F.col("id").isNotNull() & (price > 0) & (price < float("inf")) & (F.col("timestamp") >= SECONDS_TIMESTAMP_LIMIT))
    return usable.groupBy(*KEYS, F.col("timestamp").alias("at")).agg(F.max("priceUsd").alias("price"))


def latest_before(events: DataFrame, ticks: DataFrame, span_ms: int = MS_PER_HOUR) -> DataFrame:
    """``events`` with ``last``, the latest of ``ticks`` with the same keys that is not after ``at``; null when there is none.

    Ticks and events are put in order within spans of time, so a symbol that
    holds a large part of all rows is spread over many tasks. An event without
    an earlier tick in its span takes the last tick of the spans before. That
    ordered pass reads one row per span of each asset, however many ticks it has.
    """
    span = floor_to(F.col("at"), span_ms).alias("span")
    known = ticks.select(*KEYS, span, "at", F.struct("at", "price").alias("tick"))
    asked = events.select(*KEYS, span, "at", F.struct(*[c for c in events.columns if c not in KEYS]).alias("event"))
    nothing_known, nothing_asked = F.lit(None).cast(known.schema["tick"].dataType), F.lit(None).cast(asked.schema["event"].dataType)
    rows = known.withColumn("event", nothing_asked).unionByName(asked.withColumn("tick", nothing_known))
    # Ticks go before events of the same moment.
    within = Window.partitionBy(*KEYS, "span").orderBy("at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = rows.withColumn("last", F.last("tick", ignorenulls=True).over(within)).where("event is not null")
    ends = rows.groupBy(*KEYS, "span").agg(F.max("tick").alias("tick"))
    before = Window.partitionBy(*KEYS).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*KEYS, "span", F.last("tick", ignorenulls=True).over(before).alias("carried"))
    found = met.join(carried, [*KEYS, "span"])
    return found.select(*KEYS, "event.*", F.coalesce("last", "carried").alias("last"))


def spot_price_check(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Each US-dollar quote beside the latest archived price of every asset with its symbol, and their difference in percent.

    ``quotes`` has ``request_id, line_no, fetched_at, base, amount``. An asset
    without a tick up to the quote gives no row. An old price shows a feed
    that has stopped, a large difference a wrong one.
    """
    ticks = priced_ticks(history)
    asked = quotes.select("request_id", "line_no", F.col("base").alias("symbol"), F.col("amount").alias("spot_price"),
                          F.floor(F.unix_micros("fetched_at") / 1000).alias("at"))
    found = latest_before(asked.join(ticks.select(*KEYS).distinct(), "symbol"), ticks).where("last is not null")
    feed = F.col("last.price")
    return found.select("request_id", "line_no", "id", "symbol", "spot_price", F.col("last.at").alias("tick_timestamp"), feed.alias("feed_price"),
                        ((F.col("spot_price") - feed) / feed * 100).alias("difference_percent"))
