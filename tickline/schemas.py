"""Schemas of the captured responses, the topic log and the tick tables.

All fields are nullable, as the feed gives no guarantees about any of them.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The seven numeric fields of an asset object, in the order the API lists them.
NUMERIC_FIELDS = (
    "supply",
    "maxSupply",
    "marketCapUsd",
    "volumeUsd24Hr",
    "priceUsd",
    "changePercent24Hr",
    "vwap24Hr",
)

# Every key a raw asset object carries, in the order the API lists them.
ASSET_KEYS = ("id", "rank", "symbol", "name") + NUMERIC_FIELDS + ("explorer",)

# The supply and market views of a raw asset, as the split feed publishes them.
SUPPLY_VIEW_KEYS = ("id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd")
MARKET_VIEW_KEYS = ("id", "name", "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr")

# Topics of the split feed; every other topic of the log carries normalised ticks.
SPLIT_FEED_TOPICS = ("topic1", "topic2", "topic3")

ASSET_RESPONSES = StructType(
    [
        StructField("request_id", LongType()),
        StructField("asset", StringType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# List and spot-price responses have the same columns, without the asset.
LIST_RESPONSES = StructType([f for f in ASSET_RESPONSES.fields if f.name != "asset"])
SPOT_RESPONSES = LIST_RESPONSES

# The topic log, with the columns a Kafka source delivers.
FEED_LOG = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

_STRING_FIELDS = ("id", "asset_rank", "symbol", "name")


def _archive_tick() -> StructType:
    fields = [StructField("timestamp", LongType())]
    fields += [StructField(n, StringType()) for n in _STRING_FIELDS]
    fields += [StructField(n, DoubleType()) for n in NUMERIC_FIELDS]
    fields.append(StructField("explorer", StringType()))
    return StructType(fields)


# The tick history table, as the archiver appends it.
ARCHIVE_TICK = _archive_tick()
ARCHIVE_COLUMNS = tuple(ARCHIVE_TICK.fieldNames())

# The fields the live statistics read from a tick message.
LIVE_TICK = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("priceUsd", DoubleType()),
        StructField("volumeUsd24Hr", DoubleType()),
    ]
)

# Legacy history table with snake_case names; its timestamp is text.
LEGACY_NUMERIC = {
    "supply": "supply",
    "max_supply": "maxSupply",
    "market_cap_usd": "marketCapUsd",
    "volume_usd_24hr": "volumeUsd24Hr",
    "price_usd": "priceUsd",
    "change_percent_24hr": "changePercent24Hr",
    "vwap_24hr": "vwap24Hr",
}
LEGACY_STRING = {
    "timestamp": "timestamp",
    "asset_id": "id",
    "asset_rank": "rank",
    "symbol": "symbol",
    "name": "name",
}
LEGACY_TICK = StructType(
    [StructField(n, StringType()) for n in LEGACY_STRING]
    + [StructField(n, DoubleType()) for n in LEGACY_NUMERIC]
    + [StructField("explorer", StringType())]
)
LEGACY_COLUMNS = tuple(LEGACY_TICK.fieldNames())
