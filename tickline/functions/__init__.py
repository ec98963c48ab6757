"""Column expressions: JSON validation and access, number texts, event time."""

from tickline.functions.json import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    as_array,
    as_object,
    decimal_text_value,
    has_keys,
    integer_value,
    is_json_null,
    is_number,
    is_number_or_decimal_text,
    is_present,
    json_integer,
    json_text,
    looks_like_object_text,
    number_or_decimal_text,
    parse_single_json,
    undecodable_object,
    variant_type,
)
from tickline.functions.time import (
    duration_ms,
    event_time,
    floor_to,
    utc_day_of_ms,
    utc_day_of_timestamp,
    utc_hour_of_ms,
    utc_hour_of_timestamp,
)

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "as_array",
    "as_object",
    "decimal_text_value",
    "duration_ms",
    "event_time",
    "floor_to",
    "has_keys",
    "integer_value",
    "is_json_null",
    "is_number",
    "is_number_or_decimal_text",
    "is_present",
    "json_integer",
    "json_text",
    "looks_like_object_text",
    "number_or_decimal_text",
    "parse_single_json",
    "undecodable_object",
    "utc_day_of_ms",
    "utc_day_of_timestamp",
    "utc_hour_of_ms",
    "utc_hour_of_timestamp",
    "variant_type",
]
