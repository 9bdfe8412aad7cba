"""Repairing messages that were dropped only for the way their fields were written."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import schema as S
from attrition.operators import records as R

_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_NOT_FINITE = ["NaN", "Infinity", "-Infinity"]
_RAW_FIELDS = T.MapType(T.StringType(), T.StringType())


def _field_text(raw: Column, wire: str) -> Column:
    """Text of a field: under its exact name, else under the only key that differs in ASCII case alone."""
    alike = F.filter(F.map_keys(raw), lambda key: F.translate(key, ascii_uppercase, ascii_lowercase) == wire.lower())
    other = F.array_distinct(alike)
    return F.when(F.map_contains_key(raw, wire), F.element_at(raw, F.lit(wire))).when(
        F.size(other) == 1, F.element_at(raw, F.get(other, 0))
    )


def _read(text: Column, kind: T.DataType) -> Column:
    """A field's text as its type; numbers may be quoted, and whole numbers may have a fraction or exponent."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.FloatType):
        return F.when(text.rlike(_JSON_NUMBER) | text.isin(_NOT_FINITE), text.try_cast("float"))
    exact, near = text.try_cast("decimal(38,18)"), text.try_cast("double")
    whole = (exact == F.floor(exact)) & (exact.cast("double") == near)
    return F.when(text.rlike(_JSON_NUMBER) & whole, exact.try_cast("int"))


def recover_records(messages: DataFrame) -> DataFrame:
    """Clean records of the messages that are complete only after repair, one per topic position.

    A field that the strict decoding leaves null is read again by
    :func:`_field_text` and :func:`_read`; ``repaired`` lists the wire names of
    those that then have a value, in record order.  Messages that are complete
    without repair are left out, as are those that stay incomplete.
    """
    keep = ("partition", "offset", "value")
    typed = R.decode_records(messages.select(*keep), keep=keep)
    needed = [c for c in S.RECORD_COLUMNS if c not in S.PLAN_COLUMNS]
    text = F.when(~R.complete_condition(needed), R.payload_text("value"))
    # Flattened through generators, so that the parse and the repairs are computed once.  Complete
    # records are left out by their null text: as a filter, the condition would be rewritten by the
    # planner for every set of renamed columns.
    raw = F.struct(R.parse_object(text, _RAW_FIELDS).alias("raw"))
    parsed = typed.select("partition", "offset", *S.RECORD_COLUMNS, F.inline(F.array(raw))).where("raw is not null")
    again = F.struct(*[_read(_field_text(F.col("raw"), w), t).alias(f"again_{c}") for w, c, t in S.WIRE_FIELDS])
    read = parsed.select("partition", "offset", *S.RECORD_COLUMNS, F.inline(F.array(again)))
    mended = [F.when(F.col(c).isNull() & F.col(f"again_{c}").isNotNull(), F.lit(w)) for w, c, _ in S.WIRE_FIELDS]
    fields = [F.coalesce(c, f"again_{c}").alias(c) for c in S.RECORD_COLUMNS]
    record = F.struct(F.array_compact(F.array(*mended)).alias("repaired"), *fields)
    repaired = read.select("partition", "offset", F.inline(F.array(record)))
    return R.distinct_positions(R.clean_records(repaired))
