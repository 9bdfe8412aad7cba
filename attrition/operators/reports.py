"""Dashboard reports over the prediction store and the other collections.

States are grouped exactly as stored (case, blanks and length matter, and
a null state is its own group), and every stored document counts,
including copies of a batch written twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.functions import expressions as X

TOP_K = 10


def churn_count_by_state(store: DataFrame) -> DataFrame:
    """Predicted churners per state; a state with none stays with 0."""
    return store.groupBy("state").agg(F.count_if(F.col("churn_prediction") == "True").alias("churn_count"))


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    # A global top-k: Spark plans orderBy + limit as TakeOrderedAndProject,
    # keeping k rows per task; the ranking window then sees only those k rows.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_states_by_churn(store: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = _ranked_top(churn_count_by_state(store), [F.desc("churn_count"), F.asc_nulls_first("state")], k)
    return ranked.select("rank", "state", "churn_count")


def avg_probability_by_state(store: DataFrame) -> DataFrame:
    """Mean churn probability (element 1) per state; short or missing arrays are skipped."""
    return store.groupBy("state").agg(F.avg(X.class_probability("probability", 1)).alias("average_probability"))


def prediction_counts(store: DataFrame) -> DataFrame:
    return store.groupBy("churn_prediction").agg(F.count(F.lit(1)).alias("count"))


def prediction_shares(store: DataFrame) -> DataFrame:
    """Each class as a captioned percentage of all documents, to one decimal.

    The window that supplies the total sees one row per class.
    """
    counts = prediction_counts(store)
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "churn_prediction",
        X.class_caption("churn_prediction").alias("caption"),
        "count",
        F.round(F.lit(100.0) * F.col("count") / total, 1).alias("percent"),
    )


def avg_day_minutes_by_state(store: DataFrame) -> DataFrame:
    return store.groupBy("state").agg(F.avg(F.col("total_day_minutes").cast("double")).alias("avg_day_minutes"))


def top_states_by_day_minutes(store: DataFrame, k: int = TOP_K) -> DataFrame:
    ranked = _ranked_top(
        avg_day_minutes_by_state(store), [F.desc_nulls_last("avg_day_minutes"), F.asc_nulls_first("state")], k
    )
    return ranked.select("rank", "state", "avg_day_minutes")


def union_collections(collections: dict[str, DataFrame]) -> DataFrame:
    """All rows of every collection, matched by column name; a missing column is null.

    ``collection`` names the collection each row came from.
    """
    tagged = [df.withColumn("collection", F.lit(name)) for name, df in collections.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def prediction_totals(collections: dict[str, DataFrame]) -> DataFrame:
    """One row of counts over every collection: all rows, predicted True, predicted False.

    One aggregate over the union, so each collection is scanned once, and
    an empty store still gives one row of zeros.
    """
    parts = [
        df.select(
            F.col("churn_prediction") if "churn_prediction" in df.columns else F.lit(None).cast("string").alias("churn_prediction")
        )
        for df in collections.values()
    ]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("churn_prediction") == "True").alias("churn_true_count"),
        F.count_if(F.col("churn_prediction") == "False").alias("churn_false_count"),
    )


PREDICTED_CHURNER_COLUMNS = ["doc_id", "stream_id", "batch_id", *S.STORED_INPUTS, "probability"]


def predicted_churners(collections: dict[str, DataFrame]) -> DataFrame:
    """Every stored row predicted exactly ``True``, from every collection that has predictions."""
    with_class = {n: df for n, df in collections.items() if "churn_prediction" in df.columns}
    union = union_collections(with_class)
    return union.where(F.col("churn_prediction") == "True").select(*PREDICTED_CHURNER_COLUMNS)


def usage_vs_prediction(store: DataFrame) -> DataFrame:
    return store.select(
        "doc_id",
        F.col("total_day_minutes").cast("double").alias("total_day_minutes"),
        X.churn_indicator("churn_prediction").alias("churn_indicator"),
    )


def state_risk_overview(store: DataFrame) -> DataFrame:
    """Per state: documents, churners, mean probability, mean day minutes and churn rank.

    The rank window runs over the per-state table (one row per state).
    """
    per_state = store.groupBy("state").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("churn_prediction") == "True").alias("churn_count"),
        F.avg(X.class_probability("probability", 1)).alias("average_probability"),
        F.avg(F.col("total_day_minutes").cast("double")).alias("avg_day_minutes"),
    )
    rank = F.rank().over(Window.orderBy(F.desc("churn_count")))
    return per_state.withColumn("churn_rank", rank.cast("int"))


def exact_day_minutes_quantiles(store: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of day minutes per state (linear interpolation).

    Values are first counted per (state, value), then the weighted exact
    percentile runs over those counts, so a hot state contributes its
    distinct values, not its raw rows.
    """
    counted = store.groupBy("state", F.col("total_day_minutes").cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_state = counted.groupBy("state").agg(
        F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("values"),
        F.percentile(F.col("v"), F.array(F.lit(0.5), F.lit(0.9)), F.col("n")).alias("q"),
    )
    return per_state.select("state", "values", F.get("q", 0).alias("median"), F.get("q", 1).alias("p90"))


def approx_day_minutes_quantiles(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per state from a mergeable quantile sketch."""
    v = F.col("total_day_minutes").cast("double")
    per_state = store.groupBy("state").agg(
        F.count(v).alias("values"),
        F.percentile_approx(v, F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q"),
    )
    return per_state.select("state", "values", F.get("q", 0).alias("median"), F.get("q", 1).alias("p90"))


def store_daily_volume(store: DataFrame) -> DataFrame:
    return store.groupBy(X.utc_date("written_at").alias("day"), "churn_prediction").agg(
        F.count(F.lit(1)).alias("documents")
    )
