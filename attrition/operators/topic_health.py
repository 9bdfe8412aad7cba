"""Health of the landed subscriber topic: decoding, retries, lateness, gaps, progress.

A topic partition can hold a very large share of all messages, so no
query here ranks or scans a whole topic partition in one task.  Ordered
questions ("the largest timestamp before this offset", "the next offset")
are answered per block of ``block_size`` consecutive offsets, and the
blocks are then stitched together through a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import schema as S
from attrition.operators import records as R

BLOCK_SIZE = 1 << 20
_MICROS_PER_SECOND = 1_000_000

# A payload read as a map of raw field texts: tells a missing key from a JSON null.
_TEXT_SCHEMA = T.MapType(T.StringType(), T.StringType())


def _block(offset: Column, block_size: int) -> Column:
    return F.floor(offset / F.lit(block_size)).cast("long")


def _raw_fields(value: str = "value") -> Column:
    """The payload as a map of raw field texts; null when it is not one JSON object."""
    return R.parse_object(R.payload_text(value), _TEXT_SCHEMA)


def _with_raw_fields(df: DataFrame) -> DataFrame:
    """Adds ``raw``, the raw-text map, parsed once through a generator.

    A plain projection would let Catalyst copy the parse into every
    expression (and filter) that reads the map.
    """
    keep = [c for c in df.columns]
    return df.select(*keep, F.inline(F.array(F.struct(_raw_fields().alias("raw")))))


def _is_missing(c: str) -> Column:
    v = F.col(c)
    return v.isNull() | (F.isnan(v) if c in S.FLOAT_COLUMNS else F.lit(False))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def decode_quality(messages: DataFrame) -> DataFrame:
    """Per topic partition: landed rows, distinct messages and how many decode completely.

    Flags are computed on every landed row (copies are identical), then
    counted per position and per partition: two partial aggregations.
    Only a payload whose typed record is incomplete can fail to be an
    object, so the raw-text parse runs on those rows alone.
    """
    typed = R.decode_records(messages.select("partition", "offset", "value"), keep=("partition", "offset", "value"))
    incomplete = typed.select(
        "partition", "offset", "value", _any([_is_missing(c) for c in S.RECORD_COLUMNS]).alias("incomplete")
    )
    # The raw-text parse gets a null input (and does no work) for complete records.
    text = F.when(F.col("incomplete"), R.payload_text("value"))
    parsed = incomplete.select(
        "partition",
        "offset",
        "incomplete",
        F.inline(F.array(F.struct(R.parse_object(text, _TEXT_SCHEMA).alias("raw")))),
    )
    flagged = parsed.select(
        "partition",
        "offset",
        (F.col("incomplete") & F.col("raw").isNull()).alias("not_object"),
        (F.col("incomplete") & F.col("raw").isNotNull()).alias("incomplete"),
    )
    per_position = flagged.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max("not_object").alias("not_object"), F.max("incomplete").alias("incomplete")
    )
    per_partition = per_position.groupBy("partition").agg(
        F.sum("copies").cast("long").alias("landed_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if("not_object").alias("not_object"),
        F.count_if("incomplete").alias("incomplete"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    return per_partition.select(
        "partition",
        "landed_rows",
        "messages",
        "not_object",
        "incomplete",
        (F.col("messages") - F.col("not_object") - F.col("incomplete")).alias("complete"),
        "min_offset",
        "max_offset",
    )


def _first_field(cond_for: dict[str, Column]) -> Column:
    """Name of the first wire field (in record order) whose condition holds."""
    out = F.lit(None).cast("string")
    for w in reversed(S.WIRE_NAMES):
        out = F.when(cond_for[w], F.lit(w)).otherwise(out)
    return out


def _any_of(conds: dict[str, Column]) -> Column:
    return _any([F.coalesce(v, F.lit(False)) for v in conds.values()])


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages the scorer drops, with the first reason and field, and the raw payload.

    Reasons in order: ``not_json`` (not one JSON object), ``missing_field``,
    ``bad_type`` (present, not null, wrong type), ``null_field`` (JSON null
    or NaN).  A message is dropped exactly when its cleaned record is
    incomplete; plan fields never cause a drop because the scorer encodes a
    missing plan as 0.  The raw-text parse runs only on dropped rows.
    """
    typed = R.decode_records(messages.select("partition", "offset", "value"), keep=("partition", "offset", "value"))
    dropped = _any([_is_missing(c) for c in S.RECORD_COLUMNS if c not in S.PLAN_COLUMNS])
    status = _with_raw_fields(typed.where(dropped))
    raw = F.col("raw")
    missing, bad, null = {}, {}, {}
    for w, c, typ in S.WIRE_FIELDS:
        f = F.col(c)
        present = F.map_contains_key(raw, w)
        raw_v = F.element_at(raw, F.lit(w))
        nan = F.isnan(f) if isinstance(typ, T.FloatType) else F.lit(False)
        missing[w] = ~present
        bad[w] = present & raw_v.isNotNull() & f.isNull()
        null[w] = present & (raw_v.isNull() | F.coalesce(nan, F.lit(False)))
    reason = (
        F.when(raw.isNull(), F.lit("not_json"))
        .when(_any_of(missing), F.lit("missing_field"))
        .when(_any_of(bad), F.lit("bad_type"))
        .when(_any_of(null), F.lit("null_field"))
    )
    field = (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(_any_of(missing), _first_field(missing))
        .when(_any_of(bad), _first_field(bad))
        .when(_any_of(null), _first_field(null))
    )
    rejected = status.select(
        "partition", "offset", reason.alias("reason"), field.alias("field"), F.make_valid_utf8(R.payload_text("value")).alias("value")
    )
    return R.distinct_positions(rejected)


def payload_retries(messages: DataFrame) -> DataFrame:
    """Payloads stored at two or more distinct topic positions.

    Positions are counted in partial aggregations, so a payload repeated
    millions of times is combined before it is shuffled.
    """
    agg = messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count_distinct("partition", "offset").alias("copies"),
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "value",
        "copies",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "last_timestamp",
    )


def late_messages(messages: DataFrame, max_delay_seconds: int = 3600, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Messages more than ``max_delay_seconds`` older than an earlier offset of their partition.

    ``prior_max`` (largest timestamp at a smaller offset) is a prefix
    maximum.  It is computed inside blocks of consecutive offsets, and the
    maximum of all earlier blocks comes from a per-block table (one row per
    block), so the work spreads over blocks rather than topic partitions.
    Copies of a position share the offset, so the range frame never lets a
    copy count as "before" itself.
    """
    rows = messages.select("partition", "offset", "timestamp").withColumn("block", _block(F.col("offset"), block_size))
    blocks = rows.groupBy("partition", "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = blocks.select("partition", "block", F.max("block_max").over(earlier).alias("before_block"))
    in_block = Window.partitionBy("partition", "block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("in_block", F.max("timestamp").over(in_block)).join(
        before_block, ["partition", "block"], "left"
    )
    prior = F.greatest(F.col("in_block"), F.col("before_block"))
    lateness = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    late = scanned.select("partition", "offset", "timestamp", prior.alias("prior_max"), lateness.alias("lag_us")).where(
        F.col("lag_us") > F.lit(max_delay_seconds * _MICROS_PER_SECOND)
    )
    out = late.select(
        "partition",
        "offset",
        "timestamp",
        "prior_max",
        F.floor(F.col("lag_us") / F.lit(_MICROS_PER_SECOND)).cast("long").alias("lateness_seconds"),
    )
    return R.distinct_positions(out)


def offset_gaps(messages: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Maximal runs of missing offsets between each partition's first and last offset.

    Gaps inside a block come from the next offset within the block; gaps
    between blocks from a per-block table of first and last offsets.
    """
    offsets = messages.select("partition", "offset").distinct().withColumn("block", _block(F.col("offset"), block_size))
    w = Window.partitionBy("partition", "block").orderBy("offset")
    inner = (
        offsets.withColumn("next", F.lead("offset").over(w))
        .where(F.col("next") > F.col("offset") + 1)
        .select("partition", (F.col("offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"))
    )
    blocks = offsets.groupBy("partition", "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy("partition").orderBy("block")
    across = (
        blocks.withColumn("next_lo", F.lead("lo").over(wb))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select("partition", (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per partition: the offset a consumer resumes from, distinct messages, last and max broker time."""
    per_position = messages.groupBy("partition", "offset").agg(F.max("timestamp").alias("timestamp"))
    return per_position.groupBy("partition").agg(
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.max(F.struct("offset", "timestamp")).getField("timestamp").alias("last_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )


def topic_state_values(messages: DataFrame) -> DataFrame:
    """Decoded ``State`` of each distinct position whose payload is an object with a string State.

    ``State`` is parsed as a variant, which keeps the JSON type of the
    token, so a number, boolean, null or nested value is told apart from a
    string in the same single parse.
    """
    state = R.parse_object(R.payload_text("value"), T.StructType().add("State", T.VariantType())).getField("State")
    # Flattened through a generator so the filter and projection below read one parse.
    parsed = messages.select("partition", "offset", F.inline(F.array(F.struct(state.alias("v")))))
    strings = parsed.where(F.schema_of_variant("v") == "STRING").select(
        "partition", "offset", F.col("v").cast("string").alias("state")
    )
    return R.distinct_positions(strings)


def is_state_code(c: Column) -> Column:
    """True for exactly two upper-case ASCII letters."""
    return (F.length(c) == 2) & c.rlike("^[A-Z][A-Z]")
