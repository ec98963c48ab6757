"""JSON validation and access, built from Spark's JSON and Variant expressions.

Everything here returns a ``Column`` and runs inside the JVM, so it stays in
whole-stage code generation and needs no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names (as ``schema_of_variant`` spells them) that hold a JSON number.
NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# Variant type names of a JSON number written without a fraction or exponent.
INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
# The text of a decimal number, optionally signed, with optional fraction and exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# The text of an integer, optionally signed.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

#: Session setting under which the last of duplicate keys counts; without it such JSON is refused.
LAST_KEY_COUNTS = "spark.sql.variant.allowDuplicateKeys"

VARIANT_MAP = "map<string,variant>"
VARIANT_ARRAY = "array<variant>"


def parse_single_json(text: Column) -> Column:
    """The Variant of ``text`` if it holds exactly one JSON value, else null.

    White space around the value is allowed. ``try_parse_json`` on its own
    stops after the first complete value and ignores the rest, so two JSON
    lines would pass. Wrapped as ``[text]``, trailing text is a syntax error
    unless it starts with ``,`` (which adds an array element, and is refused
    as such) or with ``]`` (which closes the array early). Only text holding
    a ``]`` can do the latter, and for such text a second parse as
    ``{"x": text}``, where a stray ``]`` is an error, settles it.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    may_close_early = F.instr(text, "]") > 0
    as_object = F.when(may_close_early, F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))))
    first = F.try_variant_get(as_array, "$[0]", "variant")
    second = F.try_variant_get(as_array, "$[1]", "variant")
    return F.when(second.isNull() & (~may_close_early | as_object.isNotNull()), first)


def accepting_duplicate_keys(df: DataFrame) -> DataFrame:
    """``df``, after its session is set to take the last of duplicate keys of a JSON object."""
    df.sparkSession.conf.set(LAST_KEY_COUNTS, "true")
    return df


def has_fraction(text: Column, key: str) -> Column:
    """True when the top-level number ``key`` of the JSON object in ``text`` is written with a fraction.

    A Variant drops the zeros of ``5.0``, so only the text tells it from an integer.
    """
    found = text.rlike(rf'"{key}"\s*:\s*-?\d+\.') & F.get_json_object(text, f"$.{key}").rlike("[.eE]")
    return F.coalesce(found, F.lit(False))


def variant_type(v: Column) -> Column:
    """Type name of a Variant value, such as ``BIGINT``, ``STRING`` or ``VOID`` for JSON null."""
    return F.schema_of_variant(v)


def as_object(v: Column) -> Column:
    """The Variant as ``map<string, variant>`` when it is a JSON object, else null."""
    return F.try_variant_get(v, "$", VARIANT_MAP)


def as_array(v: Column) -> Column:
    """The Variant as ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(v, "$", VARIANT_ARRAY)


def is_json_null(v: Column) -> Column:
    """True for a JSON null, false for any other value, null when absent."""
    return F.is_variant_null(v)


def is_present(v: Column) -> Column:
    """True when a looked-up value exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_number(v: Column) -> Column:
    """True when the Variant holds a JSON number."""
    return variant_type(v).rlike(NUMBER_TYPE)


def json_text(v: Column) -> Column:
    """A JSON string's content, or the JSON text of any other non-null value."""
    return F.try_variant_get(v, "$", "string")


def number_or_decimal_text(v: Column, kind: Column | None = None) -> Column:
    """Double of a JSON number or of a string holding a decimal number; null otherwise.

    ``kind`` is the value's type name when it is already at hand."""
    kind = variant_type(v) if kind is None else kind
    text = F.try_variant_get(v, "$", "string")
    return F.when(kind.rlike(NUMBER_TYPE), F.try_variant_get(v, "$", "double")).when(
        (kind == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double")
    )


def is_number_or_decimal_text(v: Column) -> Column:
    """True when the Variant is a JSON number or a string holding a decimal number."""
    kind = variant_type(v)
    text = F.try_variant_get(v, "$", "string")
    return kind.rlike(NUMBER_TYPE) | ((kind == "STRING") & text.rlike(DECIMAL_TEXT))


def integer_value(v: Column) -> Column:
    """Long of a JSON integer or of a string holding an integer; null otherwise.

    A number with a fraction or exponent is not an integer, and neither is a
    value outside the range of a long.
    """
    kind = variant_type(v)
    text = F.try_variant_get(v, "$", "string")
    return F.when(kind.rlike(INTEGER_TYPE), F.try_variant_get(v, "$", "decimal(38,0)").try_cast("long")).when(
        (kind == "STRING") & text.rlike(INTEGER_TEXT), F.trim(text).try_cast("long")
    )


def json_integer(v: Column) -> Column:
    """Long of a JSON integer only (not of its text); null otherwise."""
    return F.when(
        variant_type(v).rlike(INTEGER_TYPE), F.try_variant_get(v, "$", "decimal(38,0)").try_cast("long")
    )


def decimal_text_value(text: Column) -> Column:
    """Double of a text holding a decimal number; null for any other text."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def has_keys(obj: Column, keys) -> Column:
    """True when the ``map<string, variant>`` holds every one of ``keys``."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.map_contains_key(obj, F.lit(k))
    return cond


# Bare non-finite numbers, which the tick decoder accepts but the Variant parser does not.
_NON_FINITE = r"([:,\[]\s*)-?(?:NaN|Infinity)(?=\s*[,}\]])"


def looks_like_object_text(text: Column) -> Column:
    """Screen for text that can hold exactly one JSON object: valid UTF-8 that
    ends, after white space, with a closing brace. Text after a complete
    object is thereby refused, which the JSON reader itself would ignore.

    Text after the object can end with a brace too. A flat tick has its only
    closing brace at the end; text with an earlier one, rare in a log, is
    parsed strictly as well (bare ``NaN`` masked).
    """
    trimmed = F.rtrim(text, F.lit(" \t\r\n"))
    closes = F.endswith(trimmed, F.lit("}"))
    glued = F.instr(trimmed, "}") < F.length(trimmed)
    one_value = parse_single_json(F.regexp_replace(text, _NON_FINITE, "$10")).isNotNull()
    return F.when(F.is_valid_utf8(text) & closes, F.when(glued, one_value).otherwise(F.lit(True))).otherwise(
        F.lit(False)
    )


def undecodable_object(text: Column) -> Column:
    """True when non-empty text is not a JSON object: invalid UTF-8, broken or
    truncated JSON, plain text, or another JSON value such as an array.

    The reader parses against a schema holding only its corrupt-record
    column, so no field can be mistyped and the column is set exactly when
    the text does not parse as one object. Bare ``NaN`` numbers are accepted,
    as the tick decoder accepts them.
    """
    probe = F.from_json(
        text,
        "_corrupt_record string",
        {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"},
    )
    return ~looks_like_object_text(text) | probe.isNull() | probe["_corrupt_record"].isNotNull()
