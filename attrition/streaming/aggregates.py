"""Running aggregates over the subscriber stream, kept as a table current per micro-batch.

Each aggregate is a stateful streaming aggregation: Spark keeps the
running counts in the checkpointed state store, so a restart resumes them
without counting a message twice.  Every micro-batch writes the current
result as the next version of a snapshot table (see
``attrition.sources.snapshots``); versions are numbered by batch id, so a
batch replayed after a failure rewrites the same version.  Results are
small (one row per state or per hour), so each version is cheap.

Event-time windows carry no watermark on purpose: the reports must count
late messages however late they land, and the state grows with the
number of hours, not with the number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attrition import schema as S
from attrition.functions import expressions as X
from attrition.operators import ensemble as E
from attrition.operators import records as R
from attrition.sources import snapshots
from attrition.streaming import scorer


def _snapshot_sink(path: str, keep: int):
    retention: list[snapshots.RunRetention] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not retention:
            retention.append(snapshots.RunRetention(spark, path, keep))
        ledger = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
        snapshots.commit(path, batch_id, batch, ledger)
        retention[0].committed(batch_id)

    return write


def run_to_snapshot(
    aggregated: DataFrame, path: str, checkpoint: str, available_now: bool = True, keep_versions: int = 3
) -> StreamingQuery:
    """Run a streaming aggregation, writing its complete result per micro-batch.

    Of the versions this run writes, the last ``keep_versions`` are kept.
    """
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_sink(path, keep_versions))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest result of a running aggregate; empty when no batch has run."""
    v = snapshots.latest(spark, path)
    if v is None:
        return spark.createDataFrame([], schema)
    return v.table


def hourly_volume(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Messages, complete records and payload bytes per tumbling UTC hour of broker time."""
    distinct = scorer.deduplicate_positions(messages.select("partition", "offset", "timestamp", "value"), horizon)
    decoded = R.decode_records(distinct, keep=("timestamp", "value"))
    flagged = decoded.select(
        "timestamp",
        R.complete_condition(S.RECORD_COLUMNS).alias("complete"),
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"),
    )
    return flagged.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("complete").alias("complete"),
        F.sum("bytes").cast("long").alias("bytes"),
    )


def scored_stream(messages: DataFrame, ensemble: E.Ensemble, horizon: str | None = None) -> DataFrame:
    return scorer.score_messages(messages, ensemble, horizon=horizon)


def daily_accuracy(messages: DataFrame, ensemble: E.Ensemble, horizon: str | None = None) -> DataFrame:
    """Right and wrong predictions per UTC day, over messages whose own label is ``true`` or ``false``."""
    scored = scorer.score_messages(messages, ensemble, horizon=horizon, keep=("churn",))
    actual, predicted = X.label_class("churn"), X.churn_indicator("churn_prediction")
    judged = scored.select(X.utc_date("timestamp").alias("day"), actual.alias("actual"), predicted.alias("predicted"))
    return judged.where(F.col("actual").isNotNull()).groupBy("day").agg(
        F.count_if(F.col("actual") == F.col("predicted")).alias("correct"),
        F.count_if(F.col("actual") > F.col("predicted")).alias("missed"),
        F.count_if(F.col("actual") < F.col("predicted")).alias("false_alarms"),
    )


def state_risk_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("state").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("churn_prediction") == "True").alias("churners"),
        F.avg("p1").alias("mean_p1"),
    )


def prediction_totals(messages: DataFrame, ensemble: E.Ensemble, horizon: str | None = None) -> DataFrame:
    """Messages read, dropped as incomplete, and scored per class, as one running row.

    Each distinct position is decoded once; the scorer's class is a column
    that stays null for dropped messages, so one aggregation counts all.
    """
    distinct = scorer.deduplicate_positions(messages.select("partition", "offset", "timestamp", "value"), horizon)
    decoded = R.decode_records(distinct)
    scored = E.score(R.encode_plans(decoded), ensemble)
    complete = R.complete_condition(S.RECORD_COLUMNS)
    cls = F.when(complete, F.when(F.col("margin") > 0, F.lit("True")).otherwise(F.lit("False")))
    flagged = scored.select(cls.alias("cls"))
    return flagged.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("cls").isNull()).alias("dropped"),
        F.count_if(F.col("cls") == "True").alias("churn_true_count"),
        F.count_if(F.col("cls") == "False").alias("churn_false_count"),
    )


def hourly_churn_share(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("churn_prediction") == "True").alias("churners")
    )


def rolling_day_churn_share(hourly: DataFrame) -> DataFrame:
    """``window_end``, ``scored`` and ``churners`` of the 24 hours before each whole hour, from counts per ``hour``."""
    ends = F.sequence(F.col("hour") + F.expr("interval 1 hour"), F.col("hour") + F.expr("interval 24 hours"), F.expr("interval 1 hour"))
    return hourly.select(F.explode(ends).alias("window_end"), "scored", "churners").groupBy("window_end").agg(
        F.sum("scored").alias("scored"), F.sum("churners").alias("churners")
    )


def distinct_message_states(messages: DataFrame, horizon: str | None = None) -> DataFrame:
    """Decoded ``State`` text (null included) of each distinct topic position."""
    distinct = scorer.deduplicate_positions(messages.select("partition", "offset", "timestamp", "value"), horizon)
    state = R.parse_object(R.payload_text("value"), T.StructType().add("State", T.StringType())).getField("State")
    return distinct.select(state.alias("state"))
