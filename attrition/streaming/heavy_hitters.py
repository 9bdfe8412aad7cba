"""Heavy hitters of a stream in bounded space: a mergeable Misra-Gries summary.

The summary keeps at most ``k`` counters.  Each micro-batch is counted
exactly per key (a distributed aggregation), added to the running
counters, and reduced again to ``k`` counters by subtracting the
``(k+1)``-th largest count and dropping what falls to zero or below.
Summaries merged this way keep the classic guarantee: every estimate is
at most the true count and at least the true count minus N/(k+1), where
N is the number of items seen.  So the state stays at ``k`` rows however
many distinct keys the stream carries.

Each micro-batch writes the next version of the summary table, computed
from the version before it, so a replayed batch rewrites the same
version and a restart resumes from the last one completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrition.sources import snapshots

DEFAULT_COUNTERS = 2000


def reduce_counters(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count, drop non-positive ones.

    The (k+1)-th largest count comes from a distributed top-(k+1) and is
    one number; it is read on the driver and applied as a literal.
    """
    top = counts.orderBy(F.desc("count")).limit(k + 1).agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("m"))
    row = top.first()
    cut = row["m"] if row["n"] > k else 0
    return counts.select(key, (F.col("count") - F.lit(cut)).alias("count")).where(F.col("count") > 0)


def merge_batch(summary: DataFrame | None, batch: DataFrame, key: str, k: int) -> DataFrame:
    """Add a batch's exact per-key counts to the summary and reduce to ``k`` counters."""
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    combined = counts if summary is None else summary.select(key, "count").unionByName(counts)
    summed = combined.groupBy(key).agg(F.sum("count").cast("long").alias("count"))
    return reduce_counters(summed, key, k)


def _sink(path: str, key: str, k: int, keep: int = 3):
    retention: list[snapshots.RunRetention] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not retention:
            retention.append(snapshots.RunRetention(spark, path, keep))
        previous = snapshots.latest(spark, path, before=batch_id)
        rows = batch.select(key).persist()
        try:
            seen = rows.count()
            total = seen if previous is None else previous.ledger.first()["total"] + seen
            table = merge_batch(None if previous is None else previous.table, rows, key, k)
            ledger = spark.createDataFrame([(batch_id, total)], "batch_id long, total long")
            snapshots.commit(path, batch_id, table, ledger)
            retention[0].committed(batch_id)
        finally:
            rows.unpersist()

    return write


def start(keys: DataFrame, key: str, path: str, checkpoint: str, k: int = DEFAULT_COUNTERS) -> StreamingQuery:
    """Run the summary over a stream of ``key`` values until the available input is consumed."""
    return (
        keys.select(key)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_sink(path, key, k))
        .trigger(availableNow=True)
        .start()
    )


def heavy_hitters(spark: SparkSession, path: str, key: str, min_share: float, k: int = DEFAULT_COUNTERS) -> DataFrame:
    """Keys whose share may reach ``min_share``, with estimated counts and shares.

    A key is reported when its estimate is at least (min_share - 1/(k+1)) of
    all items: every key at or above ``min_share`` is then certain to
    appear, and a key reported has a true share above min_share - 1/(k+1).
    """
    v = snapshots.latest(spark, path)
    if v is None:
        return spark.createDataFrame([], f"{key} string, messages long, share double")
    total = v.ledger.first()["total"]
    floor = (min_share - 1.0 / (k + 1)) * total
    return v.table.where(F.col("count") >= F.lit(floor)).select(
        key, F.col("count").alias("messages"), (F.col("count") / F.lit(float(total))).alias("share")
    )
