"""Encoding, decoding and cleaning of subscriber records.

The same functions serve monthly extracts, batch reads of the landed
topic and streaming reads of it: each takes a DataFrame and returns a
lazy DataFrame, and extra columns (keys, offsets, timestamps) pass
through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import schema as S
from attrition.functions import expressions as X

POSITION = ["partition", "offset"]


# ---------------------------------------------------------------- encoding


def json_encode(df: DataFrame) -> Column:
    """One JSON object per row holding exactly the 20 wire fields.

    Nulls are written as JSON null rather than dropped, integers stay
    integers and 32-bit floats are written so that they read back to the
    same 32-bit value.
    """
    fields = [F.col(c).alias(w) for w, c, _ in S.WIRE_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_messages(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows to unkeyed UTF-8 JSON messages; ``keep`` columns ride along for checking."""
    return df.select(*keep, json_encode(df).alias("value"))


# ---------------------------------------------------------------- decoding


def payload_text(value: Column | str = "value") -> Column:
    """The message payload as text (bytes are read as UTF-8)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parse_object(text: Column, kind: T.DataType) -> Column:
    """Parse text that is exactly one JSON object into ``kind``, a struct or map type; anything else gives null.

    The text is read as the content of an array, so a second object or other
    text after the first makes it more than one element, or unreadable.
    """
    valid = F.when(F.is_valid_utf8(text), text)
    read = F.from_json(F.concat(F.lit("["), valid, F.lit("]")), T.ArrayType(kind), {"allowSingleQuotes": "false"})
    # The lambda reads one parse twice; repeating the parse itself would double its cost.
    return F.get(F.transform(F.array(read), lambda found: F.when(F.size(found) == 1, F.get(found, 0))), 0)


def json_decode(messages: DataFrame, schema=S.WIRE_SCHEMA, value: str = "value", into: str = "record") -> DataFrame:
    """Parse each payload (bytes read as UTF-8) into struct column ``into`` with a fixed schema.

    Fields are matched by exact name; a wrong JSON type, an integer with a
    fraction or beyond 32 bits gives null; unknown keys are ignored; an
    unparseable, empty or non-object payload gives nulls.
    """
    return messages.withColumn(into, parse_object(payload_text(value), schema))


def struct_flatten(df: DataFrame, column: str, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Promote the fields of struct ``column`` to columns, through a generator.

    ``select('column.*')`` would let a later filter be pushed below the
    projection and copy the expression that built the struct into every
    field it reads; ``inline`` of a one-element array keeps it computed
    once.  A null struct gives one row of nulls.
    """
    if keep is None:
        keep = tuple(c for c in df.columns if c != column)
    return df.select(*keep, F.inline(F.array(F.col(column))))


def decode_records(messages: DataFrame, value: str = "value", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Parse each payload once into the typed 20-field record.

    Fields are matched by exact wire name; a field of the wrong JSON type,
    an integer written with a fraction or beyond 32 bits becomes null;
    an unparseable, empty or non-object payload gives a row of nulls.

    The parsed struct is flattened through a generator rather than
    ``select('v.*')``: with a later null filter Catalyst would otherwise
    copy the JSON parse once per field.
    """
    if keep is None:
        keep = tuple(c for c in messages.columns if c != value)
    columns = list(dict.fromkeys([*keep, value]))
    parsed = json_decode(messages.select(*columns), value=value, into="_record").select(*keep, "_record")
    flat = struct_flatten(parsed, "_record", keep)
    return flat.select(*keep, *[F.col(f"`{w}`").alias(c) for w, c, _ in S.WIRE_FIELDS])


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per topic position.

    The landing writes a position twice only as an identical copy, so a
    plain ``distinct`` removes copies.  It plans as a hash aggregation
    keyed by the whole row, with map-side combine; deduplicating by key
    with ``first()`` would need a sort-based aggregation instead.
    """
    return df.distinct()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decoded record per distinct topic position, with the broker timestamp."""
    decoded = decode_records(messages.select("partition", "offset", "timestamp", "value"))
    return distinct_positions(decoded)


# ---------------------------------------------------------------- cleaning


def complete_condition(columns: list[str]) -> Column:
    """True when none of ``columns`` is null and no float among them is NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if c in S.FLOAT_COLUMNS:
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop a row when any of ``subset`` is null or NaN; Infinity stays.

    An explicit condition rather than ``dropna``: in streaming plans the ``dropna``
    filter made query planning run out of driver memory.
    """
    return df.where(complete_condition(subset))


def encode_plans(df: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Plan texts to 0/1 flags."""
    return df.withColumns({c: X.yes_flag(c, ignore_case) for c in S.PLAN_COLUMNS})


def clean_records(df: DataFrame, ignore_case: bool = False, require_label: bool = True) -> DataFrame:
    """The scorer's cleaning: normalise the label, encode plans, then drop incomplete rows.

    Plans are encoded before the null check, so a missing plan counts as
    ``no``.  With ``require_label=False`` the label is not needed and the
    row survives without one.
    """
    out = encode_plans(df, ignore_case).withColumn("churn", X.normalize_label("churn"))
    required = [c for c in S.RECORD_COLUMNS if require_label or c != "churn"]
    return drop_incomplete(out, required)


def clean_messages(messages: DataFrame, ignore_case: bool = False, require_label: bool = True) -> DataFrame:
    """Decode and clean topic messages; one row per distinct surviving position.

    Rows are cleaned before deduplication: copies are identical, so the
    shuffle that removes them carries only complete, typed rows.
    """
    decoded = decode_records(messages.select("partition", "offset", "timestamp", "value"))
    cleaned = clean_records(decoded, ignore_case=ignore_case, require_label=require_label)
    return distinct_positions(cleaned)
