"""The streaming scorer: topic messages in, scored documents appended to the store.

The transformation is the batch pipeline applied to a streaming
DataFrame: decode, clean, deduplicate topic positions, score with the
compiled ensemble, label.  The ensemble is loaded and checked once,
before the stream starts.  Progress lives in the checkpoint, and each
micro-batch is written idempotently, so a restart neither loses nor
repeats a message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrition import schema as S
from attrition.operators import ensemble as E
from attrition.operators import records as R
from attrition.sources import store as ST
from attrition.streaming.position_bitmaps import first_at_position

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SCORED_COLUMNS = ["partition", "offset", *S.STORED_INPUTS, "churn_prediction", "probability"]


def deduplicate_positions(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each topic position once, across micro-batches.

    Without ``horizon`` every position seen is remembered in the state
    store (exact however late a copy lands; use the RocksDB state store
    for large topics).  With ``horizon`` (for example ``"48 hours"``)
    positions are remembered only that long after the broker time, which
    bounds the state when copies are known to land within it.
    """
    if horizon is None:
        return messages.dropDuplicates(R.POSITION)
    return messages.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(R.POSITION)


def score_messages(
    messages: DataFrame,
    ensemble: E.Ensemble,
    ignore_case: bool = False,
    require_label: bool = True,
    dedupe: bool = True,
    horizon: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Scored documents (position, 19 inputs, class, probability) from topic messages.

    ``keep`` names further columns of the cleaned record, such as ``churn``.

    Works on a batch or a streaming DataFrame.  Positions are deduplicated
    after cleaning: copies are identical, so only complete, typed rows
    enter the state store or the shuffle.
    """
    decoded = R.decode_records(messages.select("partition", "offset", "timestamp", "value"))
    cleaned = R.clean_records(decoded, ignore_case=ignore_case, require_label=require_label)
    if dedupe:
        cleaned = deduplicate_positions(cleaned, horizon) if messages.isStreaming else R.distinct_positions(cleaned)
    scored = E.score(cleaned, ensemble)
    return E.prediction_record(scored, keep=("partition", "offset", "timestamp", "margin", "p1", *keep)).select(
        *SCORED_COLUMNS, "timestamp", "margin", "p1", *keep
    )


def microbatch_sink(
    store: ST.Store, name: str, stream_id: str, preview: Callable[[DataFrame, int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body: write the batch to the store, then optionally preview it.

    When a preview is requested the batch is persisted, so the two outputs
    read the micro-batch once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SCORED_COLUMNS)
        if preview is not None:
            rows = rows.persist()
        try:
            ST.store_append(rows, store, name, stream_id, batch_id)
            if preview is not None:
                preview(rows, batch_id)
        finally:
            if preview is not None:
                rows.unpersist()

    return write


def start_scorer(
    messages: DataFrame,
    ensemble: E.Ensemble,
    store: ST.Store,
    name: str,
    stream_id: str,
    checkpoint: str,
    preview: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    horizon: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the scorer on a streaming topic DataFrame; the caller waits or stops it.

    With ``state_partitions`` the positions seen are dealt to that many tasks and, without
    ``horizon``, remembered in bitmaps.  Every micro-batch opens and commits the state of each of them, which for
    small micro-batches takes longer than scoring.  A restart keeps the number of the first start.
    """
    spark = messages.sparkSession
    if state_partitions is None or horizon is not None:
        scored = score_messages(messages, ensemble, horizon=horizon)
    else:
        first = first_at_position(messages.select("partition", "offset", "timestamp", "value"))
        scored = score_messages(first, ensemble, dedupe=False)
    writer = (
        scored.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(microbatch_sink(store, name, stream_id, preview))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, state_partitions)
    try:
        return writer.start()  # the query goes on with a copy of the settings
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)


def batch_preview(batch: DataFrame, n: int = 20, show: bool = True) -> DataFrame:
    """The first ``n`` rows of a micro-batch by topic position, printed untruncated when asked."""
    first = batch.orderBy(*R.POSITION).limit(n)
    if show:
        first.show(n, truncate=False)
    return first


def preview_to_table(path: str, n: int = 20, show: bool = False) -> Callable[[DataFrame, int], None]:
    """Preview of each micro-batch: its first ``n`` rows by topic position, kept in a table.

    With ``show`` the rows are also printed untruncated, as an operator
    watching the scorer would read them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch_preview(batch, n, show)
        ranked = first.withColumn("batch_id", F.lit(batch_id).cast("long"))
        ranked.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_scored(spark: SparkSession, store: ST.Store, name: str) -> DataFrame:
    """The documents a scorer run wrote, with typed run and batch columns."""
    df = ST.store_scan(spark, store, name)
    return df.withColumn("batch_id", F.col("batch_id").cast("long")).withColumn("stream_id", F.col("stream_id").cast("string"))
