"""Where a scorer run began to predict more or less churn than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.store_audit import COPY_KEY

#: A steady run exceeds this about once in 20.
STEADY = 1.358
_BATCHES = 4096


def run_change_points(store: DataFrame, block: int = _BATCHES) -> DataFrame:
    """Per run, the batch after which the share of predicted churners changed most.

    The change after a batch is the gap between its running number of churners and
    what an even spread over the run would give.  Running numbers are taken within
    blocks of batches and stitched by a table of block sums, so no task reads a
    whole run.  Documents stored twice count once.
    """
    distinct = store.where(F.col("churn_prediction").isin("True", "False")).groupBy(*COPY_KEY).agg(F.lit(1).alias("one"))
    exact = lambda c, window: F.sum(c).over(window).cast("decimal(19,0)")
    batches = distinct.groupBy("stream_id", "batch_id", F.floor(F.col("batch_id") / block).alias("block")).agg(
        F.count("*").alias("n"), F.count_if(F.col("churn_prediction") == "True").alias("c")
    )
    blocks = batches.groupBy("stream_id", "block").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    run = Window.partitionBy("stream_id")
    before = run.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(19,0)")
    blocks = blocks.select(
        "stream_id", "block",
        F.coalesce(exact("n", before), zero).alias("n_before"), F.coalesce(exact("c", before), zero).alias("c_before"),
        exact("n", run).alias("n_run"), exact("c", run).alias("c_run"),
    )
    within = Window.partitionBy("stream_id", "block").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    running = batches.withColumn("n_b", exact("n", within)).withColumn("c_b", exact("c", within)).join(blocks, ["stream_id", "block"])
    running = running.withColumn("n_b", F.col("n_b") + F.col("n_before")).withColumn("c_b", F.col("c_b") + F.col("c_before"))
    # The gap times the documents of the run is a whole number, so ties are exact.
    gap = F.abs(F.col("c_b") * F.col("n_run") - F.col("c_run") * F.col("n_b"))
    best = F.max(F.struct(gap.alias("gap"), (-F.col("batch_id")).alias("latest"), "n_b", "c_b", "n_run", "c_run")).alias("b")
    found = running.groupBy("stream_id").agg(best).select("stream_id", *(F.col(f"b.{c}").cast("double").alias(c) for c in ("gap", "n_b", "c_b", "n_run", "c_run")), (-F.col("b.latest")).alias("last_batch"))
    spread = F.sqrt(F.col("c_run") * (1 - F.col("c_run") / F.col("n_run")))
    after = F.col("n_run") - F.col("n_b")
    return found.select(
        "stream_id",
        F.col("n_run").cast("long").alias("documents"),
        "last_batch",
        (F.col("c_b") / F.col("n_b")).alias("share_before"),
        F.when(after > 0, (F.col("c_run") - F.col("c_b")) / after).alias("share_after"),
        F.when((F.col("c_run") > 0) & (F.col("c_run") < F.col("n_run")), F.col("gap") / F.col("n_run") / spread).otherwise(0.0).alias("strength"),
    ).withColumn("changed", F.col("strength") > STEADY)
