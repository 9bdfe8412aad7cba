"""Scoring the labelled extract and judging the ensemble against true labels.

Every metric is computed in one pass of conditional aggregates (no join
of rows against a threshold or band table), then reshaped from one wide
row into a handful of long rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions import expressions as X
from attrition.operators import ensemble as E
from attrition.operators import extract as XT

THRESHOLDS = [k / 10.0 for k in range(1, 10)]


def score_extract(extract: DataFrame, ensemble: E.Ensemble) -> DataFrame:
    """Clean rows of the extract with margin, p1 and the cleaned ``label`` text."""
    clean = XT.clean_extract(extract).withColumnRenamed("churn", "label")
    scored = E.score(clean, ensemble)
    return scored.withColumn(
        "churn_prediction", F.when(F.col("margin") > 0, F.lit("True")).otherwise(F.lit("False"))
    )


def with_true_class(scored: DataFrame) -> DataFrame:
    """Scored rows whose label is exactly ``true`` or ``false``, with ``actual`` 1/0."""
    return scored.withColumn("actual", X.label_class("label")).where(F.col("actual").isNotNull())


def _stack(wide: DataFrame, rows: list[list[tuple[str, Column]]]) -> DataFrame:
    structs = [F.struct(*[c.alias(n) for n, c in r]) for r in rows]
    return wide.select(F.inline(F.array(*structs)))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    labelled = with_true_class(scored)
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    wide = labelled.agg(
        *[F.count_if((F.col("actual") == a) & (F.col("predicted") == p)).alias(f"c{a}{p}") for a, p in cells]
    )
    return _stack(
        wide,
        [[("actual", F.lit(a)), ("predicted", F.lit(p)), ("rows", F.col(f"c{a}{p}").cast("long"))] for a, p in cells],
    )


def auc_and_log_loss(scored: DataFrame, buckets: int = 1024) -> DataFrame:
    """Rank AUC (ties count half) and mean log loss of p1 against the true class.

    Rows are first reduced to one row per distinct p1 with its positive and
    negative counts.  The count of negatives below each score is a prefix
    sum, computed without ordering the whole table in one task: scores are
    cut into ``buckets`` fixed-width ranges of p1; inside a range the
    running sum is a window per range, and the negatives of all lower
    ranges come from a per-range table of ``buckets`` rows.
    """
    labelled = with_true_class(scored)
    chance = F.when(F.col("actual") == 1, F.col("p1")).otherwise(F.lit(1.0) - F.col("p1"))
    per_score = labelled.groupBy("p1").agg(
        F.count_if(F.col("actual") == 1).alias("pos"),
        F.count_if(F.col("actual") == 0).alias("neg"),
        F.sum(-F.coalesce(F.log(chance), F.lit(float("-inf")))).alias("loss"),
    )
    bucket = F.least(F.greatest(F.floor(F.col("p1") * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    per_score = per_score.withColumn("bucket", bucket)
    per_bucket = per_score.groupBy("bucket").agg(F.sum("neg").alias("bucket_neg"))
    lower = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("bucket", F.coalesce(F.sum("bucket_neg").over(lower), F.lit(0)).alias("neg_before"))
    within = Window.partitionBy("bucket").orderBy("p1").rowsBetween(Window.unboundedPreceding, -1)
    pairs = per_score.withColumn("neg_within", F.coalesce(F.sum("neg").over(within), F.lit(0))).join(
        offsets, "bucket", "left"
    )
    neg_below = F.col("neg_within") + F.col("neg_before")
    totals = pairs.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * neg_below + 0.5 * F.col("pos") * F.col("neg")).alias("wins"),
        F.sum("loss").alias("loss"),
    )
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return totals.select(
        p.alias("positives"),
        n.alias("negatives"),
        F.when((p > 0) & (n > 0), F.col("wins") / (p.cast("double") * n)).alias("auc"),
        (F.col("loss") / (p + n)).alias("log_loss"),
    )


def threshold_sweep(scored: DataFrame, thresholds: list[float] = THRESHOLDS) -> DataFrame:
    labelled = with_true_class(scored)
    aggs = [F.count_if(F.col("actual") == 1).alias("pos")]
    for i, t in enumerate(thresholds):
        flagged = F.col("p1") >= F.lit(t)
        aggs += [F.count_if(flagged).alias(f"f{i}"), F.count_if(flagged & (F.col("actual") == 1)).alias(f"t{i}")]
    wide = labelled.agg(*aggs)
    rows = []
    for i, t in enumerate(thresholds):
        f, tp = F.col(f"f{i}"), F.col(f"t{i}")
        rows.append(
            [
                ("threshold", F.lit(t)),
                ("flagged", f.cast("long")),
                ("true_positives", tp.cast("long")),
                ("precision", F.when(f > 0, tp / f)),
                ("recall", F.when(F.col("pos") > 0, tp / F.col("pos"))),
            ]
        )
    return _stack(wide, rows)


def probability_band(p1: Column, bands: int = 10) -> Column:
    """Band b holds b/bands <= p1 < (b+1)/bands; the top band also holds p1 = 1.

    Counted as the number of band edges at or below p1, the same
    comparisons as the definition, so no rounding of ``p1 * bands`` can
    move a row across an edge.
    """
    passed = sum((F.when(p1 >= F.lit(k / float(bands)), 1).otherwise(0) for k in range(1, bands)), F.lit(0))
    return passed.cast("int")


def calibration_by_decile(scored: DataFrame) -> DataFrame:
    labelled = with_true_class(scored)
    return labelled.groupBy(probability_band(F.col("p1")).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p1").alias("mean_p1"),
        F.avg(F.col("actual").cast("double")).alias("observed_rate"),
    )


def cumulative_gains(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Cumulative gains by probability band, highest band first.

    For each band b, the share of all labelled rows and of all churners
    found in bands b and above, and their ratio (lift): how much better
    than random a call list cut at that band is.  Rows are counted per
    band in one aggregation; the running sums run over the band table
    (``bands`` rows).
    """
    labelled = with_true_class(scored)
    per_band = labelled.groupBy(probability_band(F.col("p1"), bands).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("actual") == 1).alias("churners")
    )
    down = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    row_share = F.sum("rows").over(down) / F.sum("rows").over(everything)
    churner_share = F.try_divide(F.sum("churners").over(down), F.sum("churners").over(everything))
    return per_band.select(
        "band",
        "rows",
        "churners",
        row_share.alias("cumulative_share_of_rows"),
        churner_share.alias("cumulative_share_of_churners"),
        (churner_share / row_share).alias("lift"),
    )


def _risk_columns() -> list[Column]:
    actual = X.label_class("label")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg("p1").alias("mean_p1"),
        F.avg(F.when(F.col("margin") > 0, 1.0).otherwise(0.0)).alias("predicted_share"),
        F.avg(actual.cast("double")).alias("observed_rate"),
    ]


def risk_by_state(scored: DataFrame) -> DataFrame:
    return scored.groupBy("state").agg(*_risk_columns())


def score_drift_by_month(scored: DataFrame) -> DataFrame:
    return scored.groupBy("extract_date").agg(*_risk_columns())


def current_rows(scored: DataFrame) -> DataFrame:
    """Each subscriber's scored row with the latest extract date, ties to the higher p1.

    A ``max`` over a struct per subscriber: a hash aggregation with
    map-side combine, no sort of any group.
    """
    cols = [c for c in scored.columns if c not in ("subscriber_id", "extract_date", "p1")]
    best = F.max(F.struct("extract_date", "p1", *cols)).alias("best")
    picked = scored.groupBy("subscriber_id").agg(best)
    return picked.select("subscriber_id", *[F.col(f"best.{c}").alias(c) for c in ["extract_date", "p1", *cols]])


def top_k_per_group(
    df: DataFrame, group: str, order: list[Column], k: int = 5, salt_buckets: int = 64, salt_on: str | None = None
) -> DataFrame:
    """Rows ranked 1..k within each group, without sorting a whole hot group in one task.

    First each group is split into ``salt_buckets`` sub-groups by a hash of
    ``salt_on`` and the top k is taken inside each; only those survivors
    (at most k per sub-group) meet in the final ranking by group.  The
    result is the same as one ranking over the whole group.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_on)), F.lit(salt_buckets)) if salt_on else F.lit(0)
    pre = df.withColumn("_salt", salt)
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = pre.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.drop("_salt", "_r")


def top_risk_subscribers_by_state(scored: DataFrame, k: int = 5) -> DataFrame:
    current = current_rows(scored.select("subscriber_id", "extract_date", "p1", "state"))
    ranked = top_k_per_group(
        current, "state", [F.col("p1").desc(), F.col("subscriber_id").asc()], k=k, salt_on="subscriber_id"
    )
    return ranked.select("state", F.col("rank").cast("int"), "subscriber_id", "extract_date", "p1")


def churn_reasons(scored: DataFrame) -> DataFrame:
    """Observed churn and mean probability per number of service calls and international plan."""
    actual = X.label_class("label")
    cells = scored.groupBy("customer_service_calls", F.col("international_plan").alias("intl_flag")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(actual == 1, F.lit(False))).alias("churners"),
        F.avg(actual.cast("double")).alias("observed_rate"),
        F.avg("p1").alias("mean_p1"),
    )
    return cells
