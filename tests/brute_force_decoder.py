"""A plain-Python, message-at-a-time statement of the decoding rules, for tests.

It reads every landed row with pyarrow and applies the rules one message
at a time, which is only sensible for test-sized tables.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow.parquet as pq

from attrition import schema as S
from pyspark.sql import types as T

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_object(payload: bytes | None):
    if payload is None:
        return None
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def typed_value(v, typ):
    if v is None:
        return None
    if isinstance(typ, T.IntegerType):
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        return v if INT_MIN <= v <= INT_MAX else None
    if isinstance(typ, T.FloatType):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        return float(np.float32(v))
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return json.dumps(v)


def decode(payload: bytes | None) -> dict:
    obj = parse_object(payload)
    out = {}
    for w, c, t in S.WIRE_FIELDS:
        out[c] = None if obj is None else typed_value(obj.get(w), t)
    return out


def landed_rows(base_dir: str) -> list[dict]:
    table = pq.read_table(f"{base_dir}/usage_messages.parquet")
    return table.to_pylist()


def distinct_messages(base_dir: str) -> dict[tuple[int, int], dict]:
    return {(r["partition"], r["offset"]): r for r in landed_rows(base_dir)}


def is_missing_value(c: str, v) -> bool:
    return v is None or (c in S.FLOAT_COLUMNS and isinstance(v, float) and math.isnan(v))


def scorer_drops(rec: dict) -> bool:
    return any(is_missing_value(c, rec[c]) for c in S.RECORD_COLUMNS if c not in S.PLAN_COLUMNS)


def quarantine_reason(payload: bytes | None) -> tuple[str, str | None]:
    obj = parse_object(payload)
    if obj is None:
        return "not_json", None
    for w, _, _ in S.WIRE_FIELDS:
        if w not in obj:
            return "missing_field", w
    for w, _, t in S.WIRE_FIELDS:
        if obj[w] is not None and typed_value(obj[w], t) is None:
            return "bad_type", w
    for w, c, t in S.WIRE_FIELDS:
        v = typed_value(obj[w], t)
        if obj[w] is None or (isinstance(v, float) and math.isnan(v)):
            return "null_field", w
    raise AssertionError("a dropped message must have a reason")
