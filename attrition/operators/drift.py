"""How far live messages have moved from the training extract, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.functions import expressions as X
from attrition.operators.extract import feature_slots


def running_count(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``up_to``, the sum of ``n`` over all values of the group up to and including this one.

    ``counts`` has ``keys``, a ``value`` that is distinct within them, and
    ``n``.  Values are summed in ranges, 64 for each doubling, and the ranges
    then follow each other, so that no task orders all values of a group.
    """
    size = F.floor(F.log2(F.abs("value") + 1.0) * 64)
    ranged = counts.withColumn("range", F.when(F.col("value") < 0, -size).otherwise(size))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("in_range"))
    ranges = ranges.select(*keys, "range", F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("before"))
    inside = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value"))
    return (
        ranged.withColumn("inside", inside)
        .join(ranges, [*keys, "range"])
        .withColumn("up_to", F.col("before") + F.col("inside"))
        .drop("range", "before", "inside")
    )


def feature_drift(messages: DataFrame, extract: DataFrame) -> DataFrame:
    """Per UTC month of the messages and slot: the largest gap between the two cumulative distributions.

    Both inputs are clean records; ``messages`` also has its ``timestamp``.
    Between two neighbouring message values only the extract's distribution
    rises, so the largest gap lies at a message value or just below it, and
    the extract's distribution is needed only there.  The distance is null if
    the extract has no row.
    """
    live = (
        feature_slots(messages.withColumn("month", X.utc_month("timestamp")), keep=("month",))
        .groupBy("month", "slot", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = feature_slots(extract, keep=()).groupBy("slot", "value").agg(F.count(F.lit(1)).alias("n"))
    asked = live.select("slot", "value", F.lit(0).cast("long").alias("n"))
    trained = running_count(known.unionByName(asked).groupBy("slot", "value").agg(F.sum("n").alias("n")), ["slot"])
    trained = trained.select("slot", "value", F.col("n").alias("known"), F.col("up_to").alias("known_up_to"))
    rows = known.groupBy("slot").agg(F.sum("n").alias("known_rows"))
    months = live.groupBy("month", "slot").agg(F.sum("n").alias("messages"))
    points = (
        running_count(live, ["month", "slot"])
        .join(trained, ["slot", "value"])
        .join(months, ["month", "slot"])
        .join(rows, "slot", "left")
    )
    at = F.abs(F.col("up_to") / F.col("messages") - F.col("known_up_to") / F.col("known_rows"))
    below = F.abs(
        (F.col("up_to") - F.col("n")) / F.col("messages") - (F.col("known_up_to") - F.col("known")) / F.col("known_rows")
    )
    return points.groupBy("month", "slot").agg(
        F.get(F.array(*map(F.lit, S.FEATURES)), F.col("slot")).alias("feature"),
        F.first("messages").alias("messages"),
        F.max(F.greatest(at, below)).alias("distance"),
    )
