"""Spot-price responses: pass-through payloads and JSON lines.

A spot-price body is opaque JSON that is handed on as it is. When the
request failed, or the body is not exactly one JSON value, or the value is
falsy (``null``, ``false``, ``0``, ``0.0``, ``""``, ``{}`` or ``[]``), a fixed
error object takes its place. The status does not matter otherwise: an
error response with a JSON body is passed through.

A body may also hold several JSON values, one per line; each line is then
parsed on its own and a bad line never affects the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.json import (
    NUMBER_TYPE,
    accepting_duplicate_keys,
    is_number_or_decimal_text,
    json_text,
    number_or_decimal_text,
    parse_single_json,
    variant_type,
)
from tickline.operators.evaluate import with_columns_once

# The fixed payload that stands in for a missing or empty spot price.
ERROR_PAYLOAD = '{"error": "Failed to fetch Bitcoin price."}'

# Line breaks that end a line of a JSON-lines body.
LINE_BREAK = r"\r\n|\r|\n"


def is_falsy(v: Column) -> Column:
    """True for a JSON value that is false in a boolean test: null, false, a
    zero number, an empty string, an empty object or an empty array."""
    kind = F.schema_of_variant(v)
    text = F.to_json(v)
    return (
        F.is_variant_null(v)
        | text.isin("false", '""', "{}", "[]")
        | (kind.rlike(NUMBER_TYPE) & (F.try_variant_get(v, "$", "double") == 0))
    )


def spot_payloads(responses: DataFrame) -> DataFrame:
    """``request_id, payload``: the body's JSON value, or the error object."""
    v = parse_single_json(F.col("body"))
    parsed = accepting_duplicate_keys(responses).select("request_id", "status", v.alias("_v"))
    bad = F.col("status").isNull() | F.col("_v").isNull() | is_falsy(F.col("_v"))
    payload = F.when(bad, F.lit(ERROR_PAYLOAD)).otherwise(F.to_json(F.col("_v")))
    return parsed.select("request_id", payload.alias("payload"))


def spot_json_lines(responses: DataFrame) -> DataFrame:
    """``request_id, line_no, json``: every line of a successful body that
    parses as exactly one JSON value. Lines split at LF, CR or CRLF; line
    numbers count every line from 0, empty ones included."""
    ok = accepting_duplicate_keys(responses).where((F.col("status") == 200) & F.col("body").isNotNull())
    lines = ok.select("request_id", F.posexplode(F.split(F.col("body"), LINE_BREAK, -1)).alias("line_no", "line"))
    lines = lines.where(F.length("line") > 0)
    numbered = lines.select("request_id", F.col("line_no").cast("int").alias("line_no"), "line")
    parsed = with_columns_once(numbered, {"_v": parse_single_json(F.col("line"))})
    return parsed.where(F.col("_v").isNotNull()).select("request_id", "line_no", F.to_json("_v").alias("json"))


def spot_quotes(responses: DataFrame, dollars_only: bool = False) -> DataFrame:
    """Typed spot prices: one row per parsed line whose value is an object
    with a ``data`` object, giving ``base``, ``currency`` and ``amount``
    (the double of a decimal-number text or JSON number), with the capture time.

    A body of one JSON object is its own single line, so single bodies and
    JSON-lines bodies are read the same way. With ``dollars_only``, only
    prices in US dollars with a text as base and a valid amount are given.
    """
    ok = accepting_duplicate_keys(responses).where((F.col("status") == 200) & F.col("body").isNotNull())
    lines = ok.select("request_id", "fetched_at",
                      F.posexplode(F.split(F.col("body"), LINE_BREAK, -1)).alias("line_no", "line"))
    lines = lines.where(F.length("line") > 0).withColumn("line_no", F.col("line_no").cast("int"))
    parsed = with_columns_once(lines, {"_d": F.try_variant_get(parse_single_json(F.col("line")), "$.data",
                                                               "map<string,variant>")})
    d = F.col("_d")
    if dollars_only:
        texts = (variant_type(d["base"]) == "STRING") & (variant_type(d["currency"]) == "STRING")
        parsed = parsed.where(texts & (json_text(d["currency"]) == "USD") & is_number_or_decimal_text(d["amount"]))
    return parsed.where(d.isNotNull()).select(
        "request_id", "line_no", "fetched_at",
        json_text(d["base"]).alias("base"),
        json_text(d["currency"]).alias("currency"),
        number_or_decimal_text(d["amount"]).alias("amount"),
    )
