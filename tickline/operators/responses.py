"""Single-asset poll responses: validation, tick messages and typed ticks.

A captured response is a row ``request_id, asset, status, body, fetched_at``.
It is accepted when

* the status is 200,
* the body is exactly one JSON object whose ``data`` is an object and whose
  ``timestamp`` is a JSON integer or the text of an integer,
* ``data`` has a ``rank`` key (a null rank is fine), and
* every present, non-null numeric field of ``data`` is a JSON number or the
  text of a decimal number.

Each response is judged on its own, so one bad response never holds back
the others. A refused response gets the first reason that applies, in the
order ``request_failed``, ``http_status``, ``bad_envelope``,
``missing_field``, ``bad_number``; accepted and refused responses together
hold every request exactly once.

An accepted response becomes one message on the topic named by the
requested asset (verbatim, even when the payload's ``id`` differs). The
message holds every key of ``data``, unknown ones included, with ``rank``
renamed ``asset_rank``, the numeric fields as JSON numbers and
``timestamp`` set to the envelope's integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.json import (
    accepting_duplicate_keys,
    has_fraction,
    integer_value,
    json_text,
    number_or_decimal_text,
    parse_single_json,
)
from tickline.functions.time import utc_day_of_timestamp
from tickline.operators.evaluate import pin
from tickline.schemas import NUMERIC_FIELDS

REASONS = ("request_failed", "http_status", "bad_envelope", "missing_field", "bad_number")

_DATA = "_data"
_TS = "_ts"
_REASON = "_reason"


def _num(name: str) -> str:
    return f"_num_{name}"


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add the envelope's ``data`` object (``map<string, variant>``), its integer
    timestamp, each numeric field as a double (``_num_<field>``) and
    ``_bad_number``, true when a present, non-null numeric field is neither a
    JSON number nor the text of a decimal number.

    Each step is its own projection over the previous one's columns, so every
    lookup and type test runs once per field and row.
    """
    body = F.when(F.col("status") == 200, F.col("body"))
    parsed = accepting_duplicate_keys(responses).withColumn("_envelope", parse_single_json(body))
    envelope = F.col("_envelope")
    timestamp = integer_value(F.try_variant_get(envelope, "$.timestamp", "variant"))
    parsed = parsed.withColumns({
        _DATA: F.try_variant_get(envelope, "$.data", "map<string,variant>"),
        _TS: F.when(~has_fraction(body, "timestamp"), timestamp),
    }).drop("_envelope")
    parsed = parsed.withColumns({f"_v_{n}": F.col(_DATA)[n] for n in NUMERIC_FIELDS})
    parsed = parsed.withColumns({f"_kind_{n}": F.schema_of_variant(F.col(f"_v_{n}")) for n in NUMERIC_FIELDS})
    parsed = parsed.withColumns({_num(n): number_or_decimal_text(F.col(f"_v_{n}"), F.col(f"_kind_{n}"))
                                 for n in NUMERIC_FIELDS})
    bad = F.lit(False)
    for n in NUMERIC_FIELDS:
        kind = F.col(f"_kind_{n}")
        bad = bad | (kind.isNotNull() & (kind != "VOID") & F.col(_num(n)).isNull())
    parsed = parsed.withColumn("_bad_number", bad)
    return parsed.drop(*[f"_v_{n}" for n in NUMERIC_FIELDS], *[f"_kind_{n}" for n in NUMERIC_FIELDS])


def rejection_reason(status: Column, data: Column, ts: Column, bad_number: Column) -> Column:
    """The first reason that refuses a parsed response, or null when it is accepted."""
    return (
        F.when(status.isNull(), F.lit("request_failed"))
        .when(status != 200, F.lit("http_status"))
        .when(data.isNull() | ts.isNull(), F.lit("bad_envelope"))
        .when(~F.map_contains_key(data, F.lit("rank")), F.lit("missing_field"))
        .when(bad_number, F.lit("bad_number"))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with its parsed ``_data``, ``_ts``, ``_num_<field>`` and
    ``_reason`` (null when accepted)."""
    parsed = parse_envelopes(responses)
    reason = rejection_reason(F.col("status"), F.col(_DATA), F.col(_TS), F.col("_bad_number"))
    tagged = parsed.withColumn(_REASON, reason).drop("_bad_number")
    return pin(tagged, [_DATA, _TS, *[_num(n) for n in NUMERIC_FIELDS], _REASON])


def successful_responses(responses: DataFrame) -> DataFrame:
    """Responses whose status is exactly 200."""
    return responses.where(F.col("status") == 200)


def route_by_asset(df: DataFrame) -> DataFrame:
    """Route each row to the topic named by the requested asset, verbatim."""
    return df.withColumn("topic", F.col("asset"))


def accepted(classified: DataFrame) -> DataFrame:
    """Responses that ingestion accepts."""
    return classified.where(F.col(_REASON).isNull())


def rejected_responses(classified: DataFrame) -> DataFrame:
    """``request_id, asset, reason`` for every refused response."""
    return classified.where(F.col(_REASON).isNotNull()).select("request_id", "asset", F.col(_REASON).alias("reason"))


def tick_message_value(data: Column, ts: Column, numbers: dict) -> Column:
    """UTF-8 JSON of the normalised tick: all keys of ``data``, ``rank``
    renamed ``asset_rank``, the numeric fields as the doubles in ``numbers``
    (absent keys stay absent, JSON nulls stay null) and the envelope
    timestamp ``ts``."""
    replaced = ("rank", "asset_rank", "timestamp") + NUMERIC_FIELDS
    kept = F.map_filter(data, lambda k, v: ~k.isin(*replaced))
    typed = F.map_filter(
        F.create_map(*[x for n in NUMERIC_FIELDS for x in (F.lit(n), numbers[n].cast("variant"))]),
        lambda k, v: F.map_contains_key(data, k),
    )
    fixed = F.create_map(F.lit("asset_rank"), data["rank"], F.lit("timestamp"), ts.cast("variant"))
    return F.encode(F.to_json(F.map_concat(kept, typed, fixed)), "UTF-8")


def tick_messages(classified: DataFrame) -> DataFrame:
    """``request_id, topic, value`` for every accepted response."""
    return route_by_asset(accepted(classified)).select(
        "request_id",
        "topic",
        tick_message_value(F.col(_DATA), F.col(_TS), {n: F.col(_num(n)) for n in NUMERIC_FIELDS}).alias("value"),
    )


def response_ticks(classified: DataFrame) -> DataFrame:
    """Typed ticks in the history-table schema for every accepted response,
    with the request and the requested asset as ``topic``. Unknown keys are dropped."""
    d = F.col(_DATA)
    cols = [
        F.col("request_id"),
        F.col("asset").alias("topic"),
        F.col(_TS).alias("timestamp"),
        json_text(d["id"]).alias("id"),
        json_text(d["rank"]).alias("asset_rank"),
        json_text(d["symbol"]).alias("symbol"),
        json_text(d["name"]).alias("name"),
    ]
    cols += [F.col(_num(n)).alias(n) for n in NUMERIC_FIELDS]
    cols.append(json_text(d["explorer"]).alias("explorer"))
    return accepted(classified).select(*cols)


def rejection_summary(classified: DataFrame) -> DataFrame:
    """Refused responses per requested asset, UTC day of capture and reason."""
    refused = classified.where(F.col(_REASON).isNotNull())
    return refused.groupBy(
        "asset", utc_day_of_timestamp(F.col("fetched_at")).alias("day"), F.col(_REASON).alias("reason")
    ).agg(F.count(F.lit(1)).alias("responses"))


def rejection_counts(classified: DataFrame) -> DataFrame:
    """Refused responses per requested asset and reason."""
    refused = classified.where(F.col(_REASON).isNotNull())
    return refused.groupBy("asset", F.col(_REASON).alias("reason")).agg(F.count(F.lit(1)).alias("responses"))


def poll_latency(classified: DataFrame) -> DataFrame:
    """Per requested asset and UTC day of capture: accepted responses and the
    mean and greatest delay in ms from the envelope timestamp to capture."""
    ok = accepted(classified).select(
        "asset",
        utc_day_of_timestamp(F.col("fetched_at")).alias("day"),
        (F.unix_millis(F.col("fetched_at")) - F.col(_TS)).alias("_lag"),
    )
    return ok.groupBy("asset", "day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("_lag").alias("avg_lag_ms"),
        F.max("_lag").alias("max_lag_ms"),
    )
