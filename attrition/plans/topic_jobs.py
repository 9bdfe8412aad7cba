"""Jobs over the landed subscriber topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.operators import drift as DR
from attrition.operators import ensemble as E
from attrition.operators import extract as XT
from attrition.operators import records as R
from attrition.operators import recovery as RC
from attrition.operators import topic_health as H
from attrition.sources import store as ST
from attrition.sources import tables
from attrition.sources import workspace
from attrition.streaming import scorer


def load_ensemble(spark: SparkSession, base_dir: str) -> E.Ensemble:
    return E.load_ensemble(tables.model_nodes(spark, base_dir), tables.model_trees(spark, base_dir))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed 20-field record of each distinct topic position, bad fields null."""
    return R.decode_messages(tables.messages(spark, base_dir))


def clean_message_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded records cleaned as the scorer cleans them, incomplete ones dropped."""
    cleaned = R.clean_messages(tables.messages(spark, base_dir))
    return cleaned.select("partition", "offset", *S.RECORD_COLUMNS)


def dedupe_topic_messages(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The topic with each (partition, offset) once, written as a table."""
    target = output or workspace.fresh_dir(spark, "topic-deduplicated")
    R.distinct_positions(tables.messages(spark, base_dir)).write.mode("overwrite").parquet(target)
    return spark.read.schema(S.MESSAGE_SCHEMA).parquet(target)


def payload_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads stored at two or more topic positions, with their first position and last time."""
    return H.payload_retries(tables.messages(spark, base_dir))


def message_decode_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: landed rows, distinct messages, and how many decode completely."""
    return H.decode_quality(tables.messages(spark, base_dir))


def quarantine_bad_messages(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Messages the scorer drops, with the first reason, written to a quarantine table."""
    target = output or workspace.fresh_dir(spark, "topic-quarantine")
    H.quarantine(tables.messages(spark, base_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def late_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages more than an hour older than an earlier message of their partition."""
    return H.late_messages(tables.messages(spark, base_dir))


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition's landed range."""
    return H.offset_gaps(tables.messages(spark, base_dir))


def partition_lag_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: the offset a consumer resumes from and the latest broker times."""
    return H.partition_progress(tables.messages(spark, base_dir))


def backfill_score_messages(
    spark: SparkSession,
    base_dir: str,
    store: ST.Store | None = None,
    name: str = "predictions",
    stream_id: str | None = None,
) -> DataFrame:
    """Score the whole topic in one batch run and write it as a new prediction collection.

    The collection holds store documents (id, run, batch 0, write time,
    the 19 inputs, class, probability) with their topic position.
    """
    ensemble = load_ensemble(spark, base_dir)
    scored = scorer.score_messages(tables.messages(spark, base_dir), ensemble)
    run = stream_id or f"backfill-{uuid.uuid4().hex[:8]}"
    target = store or ST.Store(workspace.fresh_dir(spark, "store-backfill"))
    ST.store_write(ST.as_documents(scored, run, 0), target, name)
    return ST.store_scan(spark, target, name).select(*scorer.SCORED_COLUMNS)


def score_messages_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score with plans matched ignoring case and blanks, and without needing a label."""
    ensemble = load_ensemble(spark, base_dir)
    scored = scorer.score_messages(tables.messages(spark, base_dir), ensemble, ignore_case=True, require_label=False)
    return scored.select("partition", "offset", "state", *S.PLAN_COLUMNS, "churn_prediction", "probability")


def recover_dropped_messages(
    spark: SparkSession, base_dir: str, store: ST.Store | None = None, name: str = "predictions", stream_id: str = "recovered"
) -> DataFrame:
    """Score the messages that the scorer drops only for the way their fields are written.

    They go to the prediction collection as one batch of run ``stream_id``;
    running the job again replaces that batch.
    """
    ensemble = load_ensemble(spark, base_dir)
    recovered = RC.recover_records(tables.messages(spark, base_dir))
    scored = E.prediction_record(E.score(recovered, ensemble), keep=("partition", "offset", "repaired"))
    path = workspace.fresh_dir(spark, "recovered-messages")
    scored.write.parquet(path)
    written = spark.read.schema(scored.schema).parquet(path)
    ST.store_append(written, store or ST.Store(workspace.fresh_dir(spark, "store-recovered")), name, stream_id, 0)
    return written


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of the messages and feature, how far its values lie from the training extract's."""
    return DR.feature_drift(R.clean_messages(tables.messages(spark, base_dir)), XT.clean_extract(tables.extract(spark, base_dir)))


def state_code_anomalies(spark: SparkSession, base_dir: str, width: int = 40) -> DataFrame:
    """Raw state values that are not two upper-case letters, per source table, with counts."""
    sources = [
        tables.extract(spark, base_dir).select(F.lit("subscriber_usage").alias("source"), "state"),
        tables.predictions(spark, base_dir).select(F.lit("prediction_store").alias("source"), "state"),
        tables.reservations(spark, base_dir).select(F.lit("reservation_store").alias("source"), "state"),
        H.topic_state_values(tables.messages(spark, base_dir)).select(F.lit("usage_messages").alias("source"), "state"),
    ]
    union = sources[0]
    for s in sources[1:]:
        union = union.unionByName(s)
    odd = union.where(F.col("state").isNull() | ~H.is_state_code(F.col("state")))
    return odd.groupBy("source", F.substring("state", 1, width).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
