"""The response and message rules restated in plain Python, one row at a time.

The tests run these over small tables collected to the test process and
compare them with the Spark jobs. They use Python's strict JSON reading
(no NaN, no trailing text) and regular expressions for number texts.
"""

from __future__ import annotations

import json
import re

NUMERIC = ("supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr")
ASSET_KEYS = ("id", "rank", "symbol", "name") + NUMERIC + ("explorer",)
SUPPLY = ("id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd")
MARKET = ("id", "name", "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr")
DECIMAL = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")
INTEGER = re.compile(r"\s*[+-]?\d+\s*")
ERROR = {"error": "Failed to fetch Bitcoin price."}
MISSING = object()


def _no_constants(name):
    raise ValueError(name)


def strict_json(text):
    """The one JSON value in ``text``, or MISSING."""
    if text is None:
        return MISSING
    try:
        return json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return MISSING


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def number_value(v):
    if is_number(v):
        return float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return float(v)
    return None


def integer_value(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and INTEGER.fullmatch(v):
        return int(v)
    return None


def text_value(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def asset_response(status, body):
    """(reason, data, timestamp) of a single-asset response; reason None when accepted."""
    if status is None:
        return "request_failed", None, None
    if status != 200:
        return "http_status", None, None
    env = strict_json(body)
    if not isinstance(env, dict) or not isinstance(env.get("data"), dict):
        return "bad_envelope", None, None
    ts = integer_value(env.get("timestamp")) if "timestamp" in env else None
    if ts is None:
        return "bad_envelope", None, None
    data = env["data"]
    if "rank" not in data:
        return "missing_field", None, None
    for k in NUMERIC:
        v = data.get(k)
        if v is not None and number_value(v) is None:
            return "bad_number", None, None
    return None, data, ts


def tick_message(data, ts):
    out = {k: v for k, v in data.items() if k not in ("rank", "asset_rank", "timestamp")}
    out["asset_rank"] = data["rank"]
    for k in NUMERIC:
        if k in data and data[k] is not None:
            out[k] = number_value(data[k])
    out["timestamp"] = ts
    return out


def response_tick(data, ts):
    row = {"timestamp": ts, "id": text_value(data.get("id")), "asset_rank": text_value(data.get("rank")),
           "symbol": text_value(data.get("symbol")), "name": text_value(data.get("name"))}
    for k in NUMERIC:
        v = data.get(k)
        row[k] = None if v is None else number_value(v)
    row["explorer"] = text_value(data.get("explorer"))
    return row


def list_response(status, body):
    """(reason, envelope) of a list response for the split feed."""
    if status is None:
        return "request_failed", None
    if status != 200:
        return "http_status", None
    env = strict_json(body)
    if not isinstance(env, dict) or not isinstance(env.get("data"), list):
        return "bad_envelope", None
    if not env["data"]:
        return "empty_list", None
    first = env["data"][0]
    if not isinstance(first, dict) or any(k not in first for k in ASSET_KEYS):
        return "missing_field", None
    return None, env


def split_views(first):
    return {
        "topic1": first,
        "topic2": {k: first[k] for k in SUPPLY},
        "topic3": {k: first[k] for k in MARKET},
    }


def list_envelope(status, body):
    if status != 200:
        return None
    env = strict_json(body)
    if not isinstance(env, dict) or not isinstance(env.get("data"), list):
        return None
    return env


def json_int(v):
    if isinstance(v, bool):
        return None
    return v if isinstance(v, int) else None


def spot_payload(status, body):
    v = strict_json(body)
    if status is None or v is MISSING or not v:
        return ERROR
    return v


def spot_lines(status, body):
    if status != 200 or body is None:
        return []
    out = []
    for i, line in enumerate(re.split(r"\r\n|\r|\n", body)):
        if not line:
            continue
        v = strict_json(line)
        if v is not MISSING:
            out.append((i, v))
    return out


def decode_object(value: bytes | None):
    """The JSON object of a message, or None when it cannot be decoded.

    Bare NaN is accepted, as the tick decoder accepts it.
    """
    if not value:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def typed_field(obj, key, kind):
    """A field decoded as the permissive reader does: wrong kinds give None."""
    if obj is None or key not in obj:
        return None
    v = obj[key]
    if v is None:
        return None
    if kind == "long":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "double":
        if is_number(v):
            return float(v)
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v) if isinstance(v, (dict, list)) else repr(v) if isinstance(v, float) else str(v)


def canonical(v):
    """JSON text of a value with every number as a float and keys sorted, so
    that values equal as JSON give equal texts."""

    def walk(x):
        if isinstance(x, dict):
            return {k: walk(y) for k, y in x.items()}
        if isinstance(x, list):
            return [walk(y) for y in x]
        if is_number(x):
            return float(x)
        return x

    return json.dumps(walk(v), sort_keys=True)
