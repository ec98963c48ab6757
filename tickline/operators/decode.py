"""Tick messages: decoding JSON values into typed rows, and encoding rows back.

Decoding is permissive, as a consumer of a live feed must be: keys match in
exact case and unknown keys are ignored; a missing key, a JSON null or a
value of the wrong kind (a quoted number, a fractional timestamp) gives
null for that field alone; a number in a text field gives its JSON text; a
bare ``NaN`` gives NaN. A value that is not one JSON object at all (null,
empty, invalid UTF-8, broken JSON, plain text, an array) gives a row of
nulls. Such rows are kept, so a count of decoded rows is a count of
messages; :func:`corrupt_messages` lists them with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickline.functions.json import accepting_duplicate_keys, decimal_text_value, looks_like_object_text, undecodable_object
from tickline.operators.evaluate import with_columns_once
from tickline.schemas import ARCHIVE_TICK, LEGACY_NUMERIC, LEGACY_STRING, LEGACY_TICK


def message_text(value: Column) -> Column:
    """The message bytes as text."""
    return value.cast("string")


def decode_struct(value: Column, schema: StructType) -> Column:
    """The message decoded against ``schema``; null unless it can hold one JSON object."""
    text = message_text(value)
    return F.when(looks_like_object_text(text), F.from_json(text, schema, {"allowSingleQuotes": "false"}))


def decoded_field(field: StructField) -> Column:
    """A field of the decoded ``_tick``. The JSON reader also takes a quoted ``"NaN"`` or ``"Infinity"``
    for a number; like any quoted number it gives null."""
    found = F.col("_tick")[field.name]
    if field.dataType == StringType():
        # The JSON reader writes numbers anew, so one like 1.50 is taken from the message itself.
        written = F.regexp_extract(message_text(F.col("value")), rf'(?<!\\)"{field.name}"\s*:\s*(-?\d[\d.eE+-]*)', 1)
        return F.when(found.rlike(r"^-?\d+\.\d+(E-?\d+)?$") & (written != ""), written).otherwise(found).alias(field.name)
    if field.dataType != DoubleType():
        return found.alias(field.name)
    quoted = message_text(F.col("value")).rlike(rf'(?<!\\)"{field.name}"\s*:\s*"')
    finite = F.abs(found) < float("inf")  # NaN counts as greater than any number
    return F.when(finite | ~quoted, found).alias(field.name)


def decode_ticks(messages: DataFrame, schema: StructType = ARCHIVE_TICK, keep=(),
                 corrupt_column: str | None = None) -> DataFrame:
    """One typed row per message, with the fields of ``schema`` and the columns in ``keep``.

    Only the fields of ``schema`` are converted, so a narrow schema makes the
    decoding cheaper. With ``corrupt_column`` the text of a message that is
    not one JSON object (null for a decodable or empty one) is kept in that
    column, so its all-null row can be traced to its source.
    """
    columns = {"_tick": decode_struct(F.col("value"), schema)}
    if corrupt_column:
        columns[corrupt_column] = F.when(corrupt_reason(F.col("value")) == "malformed", message_text(F.col("value")))
    decoded = with_columns_once(accepting_duplicate_keys(messages).select(*keep, "value"), columns)
    extra = [corrupt_column] if corrupt_column else []
    return decoded.select(*keep, *[decoded_field(f) for f in schema.fields], *extra)


def decode_legacy(messages: DataFrame, map_fields: bool = True, keep=()) -> DataFrame:
    """Rows of the legacy snake_case history table.

    With ``map_fields`` (the default) the API's names are mapped to the
    legacy ones (``maxSupply`` to ``max_supply`` and so on) and number texts
    are converted: a JSON number is taken as is, the text of a decimal
    number is parsed, anything else is null. With ``map_fields=False`` the
    value is decoded literally under the legacy names, which a raw asset
    object does not use, so mostly nulls come out.
    """
    if not map_fields:
        return decode_ticks(messages, LEGACY_TICK, keep)
    source_names = list(LEGACY_STRING.values()) + list(LEGACY_NUMERIC.values()) + ["explorer"]
    as_text = StructType([StructField(n, StringType()) for n in dict.fromkeys(source_names)])
    raw = decode_ticks(messages, as_text, keep)
    cols = [F.col(src).alias(dst) for dst, src in LEGACY_STRING.items()]
    cols += [decimal_text_value(F.col(src)).alias(dst) for dst, src in LEGACY_NUMERIC.items()]
    cols.append(F.col("explorer"))
    return raw.select(*keep, *cols)


def corrupt_reason(value: Column) -> Column:
    """``empty`` for a null or zero-byte value, ``malformed`` for one that is
    not exactly one JSON object, null for a decodable message."""
    text = message_text(value)
    return F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty")).when(
        undecodable_object(text), F.lit("malformed")
    )


def corrupt_messages(messages: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Messages that cannot be decoded at all, with a reason."""
    tagged = with_columns_once(messages.select(*keep, "value"), {"reason": corrupt_reason(F.col("value"))})
    return tagged.where(F.col("reason").isNotNull()).select(*keep, "reason")


def encode_messages(rows: DataFrame, topic: Column, columns=None, key_columns=()) -> DataFrame:
    """``(topic, value)`` messages holding each row as a UTF-8 JSON object, nulls kept."""
    columns = list(columns or [c for c in rows.columns if c not in key_columns])
    value = F.encode(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), "UTF-8")
    return rows.select(*key_columns, topic.alias("topic"), value.alias("value"))


def union_ticks(*streams: DataFrame) -> DataFrame:
    """All rows of every input, duplicates kept, matched by column name."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
