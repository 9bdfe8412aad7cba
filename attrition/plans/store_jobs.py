"""Jobs over the prediction store and the reservation collection."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import change_points as CP
from attrition.operators import extract as XT
from attrition.operators import reports as RP
from attrition.operators import reservations as RS
from attrition.operators import snapshot_merge as SM
from attrition.operators import store_audit as SA
from attrition.operators import summaries as SU
from attrition.plans.topic_jobs import load_ensemble
from attrition.sources import tables
from attrition.sources import workspace
from attrition.sources.landed_files import MergedFiles


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.predictions(spark, base_dir)


def collections(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Every collection of the store, by name."""
    return {"predictions": _store(spark, base_dir), "reservations": tables.reservations(spark, base_dir)}


def churn_count_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents predicted to churn per stored state; a state with none shows 0."""
    return RP.churn_count_by_state(_store(spark, base_dir))


def top_states_by_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten states with the most predicted churners, ranked, ties by state text."""
    return RP.top_states_by_churn(_store(spark, base_dir))


def avg_probability_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean stored churn probability per state, for the probability heat map."""
    return RP.avg_probability_by_state(_store(spark, base_dir))


def prediction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored documents per predicted class, as the prediction chart shows them."""
    return RP.prediction_counts(_store(spark, base_dir))


def prediction_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each predicted class as a captioned percentage of all stored documents."""
    return RP.prediction_shares(_store(spark, base_dir))


def avg_day_minutes_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean day minutes per stored state, both predicted classes together."""
    return RP.avg_day_minutes_by_state(_store(spark, base_dir))


def top_states_by_day_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten states with the highest mean day minutes, ranked."""
    return RP.top_states_by_day_minutes(_store(spark, base_dir))


def prediction_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of counts over every collection: all rows, predicted True, predicted False."""
    return RP.prediction_totals(collections(spark, base_dir))


def predicted_churners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored record predicted exactly True, as the at-risk customer list."""
    return RP.predicted_churners(collections(spark, base_dir))


def usage_vs_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day minutes against a 0/1 churn indicator per document, for the scatter plot."""
    return RP.usage_vs_prediction(_store(spark, base_dir))


UNION_COLUMNS = [
    "collection", "doc_id", "stream_id", "batch_id", "written_at", "state", "account_length", "area_code",
    "international_plan", "voice_mail_plan", "number_vmail_messages", "total_day_minutes", "total_day_calls",
    "total_day_charge", "total_eve_minutes", "total_eve_calls", "total_eve_charge", "total_night_minutes",
    "total_night_calls", "total_night_charge", "total_intl_minutes", "total_intl_calls", "total_intl_charge",
    "customer_service_calls", "churn_prediction", "probability", "reservation_id", "subscriber_id",
    "reserved_at", "channel", "status", "note",
]


def union_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every collection concatenated by column name, tagged with its collection."""
    return RP.union_collections(collections(spark, base_dir)).select(*UNION_COLUMNS)


def state_risk_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: documents, churners, mean probability, mean day minutes and churn rank."""
    return RP.state_risk_overview(_store(spark, base_dir))


def exact_median_day_minutes_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of day minutes per stored state."""
    return RP.exact_day_minutes_quantiles(_store(spark, base_dir))


def approx_day_minutes_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of day minutes per state, from a quantile sketch."""
    return RP.approx_day_minutes_quantiles(_store(spark, base_dir))


def store_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents written per UTC day and predicted class, to watch the scorer's output."""
    return RP.store_daily_volume(_store(spark, base_dir))


def store_consistency_check(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Documents failing a check, written to a quarantine table."""
    target = quarantine or workspace.fresh_dir(spark, "store-quarantine")
    SA.consistency_check(_store(spark, base_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dedupe_redelivered_batches(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The store rewritten without the copies of batches written twice."""
    target = output or workspace.fresh_dir(spark, "store-deduplicated")
    SA.dedupe_redelivered(_store(spark, base_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def store_batch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and micro-batch: documents, distinct records, write span, and whether it was redelivered."""
    return SA.batch_audit(_store(spark, base_dir))


def rescore_store_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scorer run, how often stored classes agree with the current ensemble's rescoring."""
    return SA.rescore_agreement(_store(spark, base_dir), load_ensemble(spark, base_dir))


def incremental_state_summary(
    spark: SparkSession, base_dir: str, summary: str | None = None, until=None, max_batches: int | None = None
) -> DataFrame:
    """Per-state summary kept current by merging not-yet-merged store batches, oldest first.

    Each merge run takes at most ``max_batches`` pending batches in order
    of their first write and commits one new version of the summary; runs
    repeat until nothing is pending.  ``until`` limits the refresh to
    batches first written by then, as a scheduled refresh would.  By
    default one run merges everything pending: each run scans the store
    to find pending batches, so many small runs would rescan it many
    times.  ``max_batches`` (kept modest: the oldest are picked with a
    top-n buffer of that size per task) splits a large backlog into runs.
    Where no file has landed since everything was merged, none is read.
    """
    path = summary or workspace.fresh_dir(spark, "state-summary")
    files = MergedFiles(spark, tables.table_path(base_dir, "prediction_store"), path)
    if files.any_new():
        store = _store(spark, base_dir)
        while SM.merge_store_batches(spark, path, store, until, max_batches) > 0 and max_batches is not None:
            pass
        if until is None:
            files.remember()
    return SM.read_state_summary(spark, path)


def state_prediction_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: the store's predicted churn share beside the extract's observed churn rate.

    Both sides are reduced to one row per state before a full outer join
    on the state text (null states match each other), so the join moves
    two small per-state tables, never documents or extract rows.
    """
    store = _store(spark, base_dir).where(F.col("churn_prediction").isin("True", "False"))
    predicted = store.groupBy("state").agg(
        F.count(F.lit(1)).alias("documents"),
        F.avg(F.when(F.col("churn_prediction") == "True", 1.0).otherwise(0.0)).alias("predicted_share"),
    )
    observed = XT.with_label(tables.extract(spark, base_dir)).groupBy("state").agg(
        F.count(F.lit(1)).alias("extract_rows"), F.avg(F.col("label").cast("double")).alias("observed_rate")
    )
    joined = predicted.join(observed, predicted["state"].eqNullSafe(observed["state"]), "full_outer")
    return joined.select(
        F.coalesce(predicted["state"], observed["state"]).alias("state"),
        F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
        "predicted_share",
        F.coalesce("extract_rows", F.lit(0)).cast("long").alias("extract_rows"),
        "observed_rate",
        (F.col("predicted_share") - F.col("observed_rate")).alias("gap"),
    )


def reservation_counts_by_state_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations and cancellations per state and channel, with state subtotals and a total."""
    return RS.counts_by_state_channel(tables.reservations(spark, base_dir))


def reservations_by_month_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations, distinct subscribers and notes per UTC month and status."""
    return RS.by_month_status(tables.reservations(spark, base_dir))


DASHBOARD = {
    "churn_by_state": RP.top_states_by_churn,
    "churn_heatmap_by_state": RP.top_states_by_churn,
    "probability_heatmap": RP.avg_probability_by_state,
    "prediction_chart": RP.prediction_counts,
    "prediction_pie": RP.prediction_shares,
    "avg_day_minutes_by_state": RP.top_states_by_day_minutes,
    "prediction_scatter": RP.usage_vs_prediction,
}


def dashboard_reports(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """One dashboard refresh: every report written under ``output``, and an index of them.

    The seven chart reports read one persisted copy of the few store
    columns they need (memory and disk), so the refresh scans the store
    once for them.  The totals and the churner list read every collection
    themselves.  Returns one row per written report: its name, rows and
    location.
    """
    target = output or workspace.fresh_dir(spark, "dashboard")
    colls = collections(spark, base_dir)
    chart_columns = ["doc_id", "state", "churn_prediction", "probability", "total_day_minutes"]
    store = colls["predictions"].select(*chart_columns).persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        reports = {name: fn(store) for name, fn in DASHBOARD.items()}
        reports["count_documents"] = RP.prediction_totals(colls)
        reports["churn_predictions_true"] = RP.predicted_churners(colls)
        for name, df in reports.items():
            path = f"{target}/{name}"
            df.write.mode("overwrite").parquet(path)
            written.append((name, path))
    finally:
        store.unpersist()
    index = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("location")
        )
        for name, path in written
    ]
    out = index[0]
    for df in index[1:]:
        out = out.unionByName(df)
    return out


def scorer_run_change_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scorer run, the batch after which it predicted more or less churn than before."""
    return CP.run_change_points(_store(spark, base_dir))


def trailing_usage_quantiles(spark: SparkSession, base_dir: str, days: int = 28, summaries: str | None = None) -> DataFrame:
    """Typical and heavy use of each service over the ``days`` days up to every day, from stored daily summaries."""
    path = summaries or workspace.fresh_dir(spark, "daily-usage")
    return SU.trailing_quantiles(SU.daily_usage(_store(spark, base_dir), path), days)


def repair_stored_predictions(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Score documents without a sound prediction anew, and write the whole collection to ``output``.

    The old collection is only read, so it stays in use until the new one is complete.
    """
    path = output or workspace.fresh_dir(spark, "repaired-predictions")
    repaired = SA.repair_predictions(_store(spark, base_dir), load_ensemble(spark, base_dir))
    repaired.write.parquet(path)
    return spark.read.parquet(path).select("doc_id", "stored_prediction", "churn_prediction", "probability", "repaired")
