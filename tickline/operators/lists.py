"""Asset-list responses: the split feed, quotes and snapshot statistics.

A list response's body is ``{"data": [asset, ...], "timestamp": <ms>}``.
The split feed publishes three views of the list's first asset (by
position, not by rank): the whole object to ``topic1``, its supply view to
``topic2`` and its market view to ``topic3``. The three messages of one
response come from one input row in one projection, so they are written by
the same task and published all together or not at all.

A response the split feed refuses gets the first reason that applies:
``request_failed``, ``http_status``, ``bad_envelope``, ``empty_list``,
``missing_field``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.json import (
    accepting_duplicate_keys,
    as_object,
    has_fraction,
    has_keys,
    json_integer,
    json_text,
    number_or_decimal_text,
    parse_single_json,
)
from tickline.operators.evaluate import pin, with_columns_once
from tickline.operators.stats import report_measures
from tickline.schemas import ASSET_KEYS, MARKET_VIEW_KEYS, SUPPLY_VIEW_KEYS

LIST_REASONS = ("request_failed", "http_status", "bad_envelope", "empty_list", "missing_field")
QUOTE_KEYS = ("name", "symbol", "priceUsd")


def parse_lists(responses: DataFrame) -> DataFrame:
    """Add the envelope's ``_assets`` array, integer ``_ts`` and first element ``_first``."""
    body = F.when(F.col("status") == 200, F.col("body"))
    parsed = accepting_duplicate_keys(responses).withColumn("_envelope", parse_single_json(body))
    envelope = F.col("_envelope")
    parsed = parsed.withColumns({
        "_assets": F.try_variant_get(envelope, "$.data", "array<variant>"),
        "_ts": F.when(~has_fraction(body, "timestamp"), json_integer(F.try_variant_get(envelope, "$.timestamp", "variant"))),
    })
    parsed = parsed.withColumn("_first", first_asset(F.col("_assets")))
    return parsed.drop("_envelope")


def list_rejection_reason(status: Column, assets: Column, first: Column) -> Column:
    """The first reason that refuses a parsed list response, or null when it is published."""
    return (
        F.when(status.isNull(), F.lit("request_failed"))
        .when(status != 200, F.lit("http_status"))
        .when(assets.isNull(), F.lit("bad_envelope"))
        .when(F.size(assets) == 0, F.lit("empty_list"))
        .when(first.isNull() | ~has_keys(first, ASSET_KEYS), F.lit("missing_field"))
    )


def classify_lists(responses: DataFrame) -> DataFrame:
    """Every list response with ``_assets``, ``_ts``, ``_first`` and ``_reason``."""
    parsed = parse_lists(responses)
    reason = list_rejection_reason(F.col("status"), F.col("_assets"), F.col("_first"))
    return pin(parsed.withColumn("_reason", reason), ["_assets", "_ts", "_first", "_reason"])


def rejected_lists(classified: DataFrame) -> DataFrame:
    """``request_id, reason`` for every list response the split feed refuses."""
    return classified.where(F.col("_reason").isNotNull()).select("request_id", F.col("_reason").alias("reason"))


def view(obj: Column, keys) -> Column:
    """The entries of the ``map<string, variant>`` column ``obj`` under ``keys``."""
    keys = list(keys)
    return F.map_filter(obj, lambda k, v: k.isin(*keys))


def supply_view(asset: Column) -> Column:
    """``id, rank, symbol, name, supply, maxSupply, marketCapUsd`` of a raw asset, values unconverted."""
    return view(asset, SUPPLY_VIEW_KEYS)


def market_view(asset: Column) -> Column:
    """``id, name, volumeUsd24Hr, priceUsd, changePercent24Hr, vwap24Hr`` of a raw asset, values unconverted."""
    return view(asset, MARKET_VIEW_KEYS)


def first_asset(assets: Column) -> Column:
    """Element 0 of a list's ``data`` array, by position, as ``map<string, variant>``;
    null for an empty array or a first element that is not an object."""
    return as_object(F.get(assets, 0))


def split_feed(classified: DataFrame) -> DataFrame:
    """``request_id, topic, value``: three messages for each published list response.

    Values keep the original JSON values (number texts stay texts) and carry
    no envelope timestamp; ``topic1`` keeps unknown keys too.
    """
    ok = classified.where(F.col("_reason").isNull())
    views = F.array(
        F.struct(F.lit("topic1").alias("topic"), F.to_json(F.col("_first")).alias("json")),
        F.struct(F.lit("topic2").alias("topic"), F.to_json(supply_view(F.col("_first"))).alias("json")),
        F.struct(F.lit("topic3").alias("topic"), F.to_json(market_view(F.col("_first"))).alias("json")),
    )
    fanned = ok.select("request_id", F.inline(views))
    return fanned.select("request_id", "topic", F.encode(F.col("json"), "UTF-8").alias("value"))


def _quote_columns(obj: Column) -> list[Column]:
    return [json_text(obj[k]).alias(k) for k in QUOTE_KEYS]


def first_asset_quotes(classified: DataFrame) -> DataFrame:
    """Envelope time, name, symbol and price text of each list's first asset.

    Needs status 200, an integer envelope timestamp, and a first element
    that is an object holding ``name``, ``symbol`` and ``priceUsd``.
    """
    first = F.col("_first")
    ok = classified.where(
        (F.col("status") == 200) & F.col("_ts").isNotNull() & (F.size("_assets") > 0)
        & first.isNotNull() & has_keys(first, QUOTE_KEYS)
    )
    return ok.select("request_id", F.col("_ts").alias("timestamp"), *_quote_columns(first))


def _elements(classified: DataFrame, need_ts: bool) -> DataFrame:
    """One row per element of ``data`` that is an object, with its 0-based position."""
    cond = (F.col("status") == 200) & F.col("_assets").isNotNull()
    if need_ts:
        cond = cond & F.col("_ts").isNotNull()
    rows = classified.where(cond).select("request_id", "_ts", F.posexplode("_assets").alias("position", "_e"))
    rows = with_columns_once(rows, {"_asset": as_object(F.col("_e"))})
    return rows.where(F.col("_asset").isNotNull())


def all_asset_quotes(classified: DataFrame) -> DataFrame:
    """Quote of every asset of every list: an element that is not an object
    holding ``name``, ``symbol`` and ``priceUsd`` is skipped on its own."""
    elems = _elements(classified, need_ts=True)
    ok = elems.where(has_keys(F.col("_asset"), QUOTE_KEYS))
    return ok.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        F.col("_ts").alias("timestamp"),
        *_quote_columns(F.col("_asset")),
    )


def list_snapshots(classified: DataFrame) -> DataFrame:
    """One typed snapshot per object element of each list: ``id, priceUsd, volumeUsd24Hr``."""
    elems = _elements(classified, need_ts=False)
    a = F.col("_asset")
    return elems.select(
        json_text(a["id"]).alias("id"),
        number_or_decimal_text(a["priceUsd"]).alias("priceUsd"),
        number_or_decimal_text(a["volumeUsd24Hr"]).alias("volumeUsd24Hr"),
    )


def list_snapshot_stats(classified: DataFrame) -> DataFrame:
    """Per asset id: snapshot count and the report measures across list snapshots."""
    snaps = list_snapshots(classified)
    return snaps.groupBy("id").agg(F.count(F.lit(1)).alias("snapshots"), *report_measures())


__all__ = [
    "LIST_REASONS",
    "all_asset_quotes",
    "classify_lists",
    "first_asset_quotes",
    "list_snapshot_stats",
    "list_snapshots",
    "parse_lists",
    "rejected_lists",
    "split_feed",
]
