"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash.  A source's budget is met by taking the
documents whose hash lies below a threshold, so a larger budget always
contains a smaller one, and a rerun takes the same documents.  The threshold
is found from histograms of words by hash bucket; only the bucket on the
boundary is looked at more finely.  Nothing is sorted, and texts never move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.tables import free_name, materialize, word_count

LEVELS, BITS = 3, 12
_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixTargets:
    """How much of each source a mix takes.

    ``weights`` go round the sources in code-point order, a null source last.
    All sources together give ``share`` of their words; none gives more than
    ``most`` times its own, and what it can't give is shared by the others.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most: int = 2


def _key(source: Column) -> Column:
    """A source as text that is never null: null and "" stay apart."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * BITS)


def source_targets(sizes: DataFrame, targets: MixTargets) -> DataFrame:
    """``source_key``, ``source_size``, ``target`` from one row of ``source_key``, ``source_size`` per source.

    Sources are ordered by how soon they run out as the common level rises;
    the first that doesn't run out at the level left for it sets that level.
    """
    order = Window.orderBy(F.col("source_key") == "", "source_key")
    weights = F.array(*(F.lit(float(w)) for w in targets.weights))
    before = Window.orderBy("runs_out", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.lit(float(targets.share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(order) - 1, F.lit(len(targets.weights)))))
        .withColumn("most", F.col("source_size") * float(targets.most))
        .withColumn("runs_out", F.col("most") / F.col("weight"))
        .withColumn("level", left / weight_left)
        .withColumn("level", F.when(F.col("level") <= F.col("runs_out"), F.struct("runs_out", "source_key", "level")))
        .withColumn("level", F.min("level").over(everything)["level"])
        .select(
            "source_key",
            "source_size",
            F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
        )
    )


def mix_plan(sized: DataFrame, targets: MixTargets = MixTargets()) -> DataFrame:
    """For each source: ``copies`` of every document, and one more of those with a hash below ``threshold``.

    ``sized`` is a written table of ``source_key``, ``hash`` and ``size``.
    """
    totals = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    plan = materialize(
        source_targets(totals, targets)
        .withColumn("copies", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("threshold", F.lit(0).cast("long")),
        "mix-plan",
    )
    for level in range(1, LEVELS + 1):
        plan = materialize(_refine(sized, plan, level), "mix-plan")
    # The last bucket holds documents of one hash: take them if that comes closer to the target.
    closer = F.col("left") * 2 > F.col("boundary_size")
    return plan.withColumn("threshold", F.col("threshold") + F.when(closer, 1).otherwise(0))


def _refine(sized: DataFrame, plan: DataFrame, level: int) -> DataFrame:
    """Move each threshold to the start of the bucket, 2**BITS times finer than before, where the budget ends."""
    width = 1 << (BITS * (LEVELS - level))
    bucket = F.col("hash") - F.col("hash") % width
    if level > 1:
        inside = (F.col("hash") >= F.col("threshold")) & (F.col("hash") < F.col("threshold") + (width << BITS))
        sized = sized.join(_small(plan.select("source_key", "threshold")), "source_key").where(inside)
    sums = sized.groupBy("source_key", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.partitionBy("source_key").orderBy("bucket"))
    ends = (
        sums.withColumn("up_to", up_to)
        .join(_small(plan.select("source_key", "left")), "source_key")
        .where("left > 0 and up_to > left")
        .groupBy("source_key")
        .agg(F.min(F.struct("bucket", "words", (F.col("up_to") - F.col("words")).alias("below"))).alias("end"))
    )
    kept = plan.drop("boundary_size")
    return kept.join(ends, "source_key", "left").select(
        "source_key",
        "source_size",
        "target",
        "copies",
        (F.col("left") - F.coalesce("end.below", F.lit(0))).alias("left"),
        F.coalesce("end.bucket", "threshold").alias("threshold"),
        F.coalesce("end.words", F.lit(0)).alias("boundary_size"),
    )


def _small(plan: DataFrame) -> DataFrame:
    """Broadcast a table of sources if there are few of them; else let Spark choose the join."""
    return F.broadcast(plan) if plan.limit(_BROADCAST_SOURCES + 1).count() <= _BROADCAST_SOURCES else plan


def mix_sizes(docs: DataFrame, targets: MixTargets = MixTargets()) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``taken`` counts the words the mix takes of it, repeats included: a whole
    multiple of its size, at most ``targets.most`` times.  A null text has size
    0.  Rows equal in id and text share a hash and are taken alike.
    """
    sized = _sized(docs)
    taken = F.col("size") * (F.col("copies") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0))
    return sized.join(_small(mix_plan(sized, targets)), "source_key").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )


def mix(docs: DataFrame, targets: MixTargets = MixTargets()) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, with all its columns."""
    plan = mix_plan(_sized(docs), targets).select(F.struct("source_key", "copies", "threshold").alias("plan"))
    entry, times = free_name(docs, "plan"), free_name(docs, "times")
    plan = plan.withColumnRenamed("plan", entry)
    more = F.when(_hash() < F.col(f"{entry}.threshold"), 1).otherwise(0)
    return (
        docs.join(_small(plan), _key(docs["source"]) == plan[entry]["source_key"])
        .withColumn(times, F.explode(F.array_repeat(F.lit(0), (F.col(f"{entry}.copies") + more).cast("int"))))
        .select(*docs.columns)
    )


def _sized(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", _key(F.col("source")).alias("source_key"), _hash().alias("hash"), word_count(F.col("text")).alias("size")),
        "sizes",
    )
