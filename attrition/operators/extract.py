"""Analytics over the labelled monthly extract.

All reports are hash aggregations with map-side partial aggregation, so a
hot state (one state can hold a large share of the rows) costs one
pre-aggregated row per task in the shuffle, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.functions import expressions as X
from attrition.operators import records as R


def clean_extract(extract: DataFrame, ignore_case: bool = False, require_label: bool = True) -> DataFrame:
    """Extract rows cleaned with the scorer's rules; exact repeats stay repeated."""
    cols = ["subscriber_id", "extract_date", *S.RECORD_COLUMNS]
    return R.clean_records(extract.select(*cols), ignore_case=ignore_case, require_label=require_label)


def with_label(extract: DataFrame) -> DataFrame:
    """Rows whose normalised label is exactly ``true`` or ``false``, with ``label`` 1/0."""
    return extract.withColumn("label", X.label_class(X.normalize_label("churn"))).where(
        F.col("label").isNotNull()
    )


def normalize_churn_label(extract: DataFrame) -> DataFrame:
    """Each distinct raw label with its normalised text, class and row count.

    Raw values are counted first, so the text functions run once per
    distinct label rather than once per row.
    """
    counts = extract.groupBy(F.col("churn").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    clean = X.normalize_label("raw")
    return counts.select("raw", clean.alias("clean"), X.label_class(clean).alias("label_class"), "rows")


def encode_plan_flags(extract: DataFrame) -> DataFrame:
    """Each distinct pair of raw plan texts with its strict and lenient 0/1 flags."""
    counts = extract.groupBy("international_plan", "voice_mail_plan").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "international_plan",
        "voice_mail_plan",
        X.yes_flag("international_plan").alias("intl_flag"),
        X.yes_flag("voice_mail_plan").alias("vmail_flag"),
        X.yes_flag("international_plan", ignore_case=True).alias("intl_flag_ic"),
        X.yes_flag("voice_mail_plan", ignore_case=True).alias("vmail_flag_ic"),
        "rows",
    )


def feature_slots(df: DataFrame, keep: tuple[str, ...] = ("subscriber_id", "extract_date")) -> DataFrame:
    """Long form of the 18-slot feature vector: one row per input row and slot."""
    slots = F.array(
        *[F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value")) for i, c in enumerate(S.FEATURES)]
    )
    return df.select(*keep, F.inline(slots))


def _rate_columns(label: Column) -> list[Column]:
    rows = F.count(F.lit(1))
    churners = F.count_if(label == 1)
    return [rows.alias("rows"), churners.alias("churners"), (churners / rows).alias("churn_rate")]


def churn_rate_by_state(extract: DataFrame) -> DataFrame:
    return with_label(extract).groupBy("state").agg(*_rate_columns(F.col("label")))


def churn_rate_by_service_calls(extract: DataFrame) -> DataFrame:
    return with_label(extract).groupBy("customer_service_calls").agg(*_rate_columns(F.col("label")))


def churn_rate_by_plans(extract: DataFrame) -> DataFrame:
    """Churn rate for every grouping of the two plan flags (a cube), labelled by grouping."""
    flagged = with_label(extract).select(
        X.yes_flag("international_plan").alias("intl_flag"),
        X.yes_flag("voice_mail_plan").alias("vmail_flag"),
        "label",
    )
    cubed = flagged.cube("intl_flag", "vmail_flag").agg(
        F.grouping_id("intl_flag", "vmail_flag").alias("gid"), *_rate_columns(F.col("label"))
    )
    grouping = (
        F.when(F.col("gid") == 0, "both")
        .when(F.col("gid") == 1, "intl")
        .when(F.col("gid") == 2, "vmail")
        .otherwise("all")
    )
    return cubed.select(grouping.alias("grouping"), "intl_flag", "vmail_flag", "rows", "churners", "churn_rate")


_USAGE = [
    ("day_minutes", "total_day_minutes"),
    ("day_calls", "total_day_calls"),
    ("day_charge", "total_day_charge"),
    ("eve_minutes", "total_eve_minutes"),
    ("eve_calls", "total_eve_calls"),
    ("eve_charge", "total_eve_charge"),
    ("night_minutes", "total_night_minutes"),
    ("night_calls", "total_night_calls"),
    ("night_charge", "total_night_charge"),
    ("intl_minutes", "total_intl_minutes"),
    ("intl_calls", "total_intl_calls"),
    ("intl_charge", "total_intl_charge"),
]


def _finite_or_null(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v) if c in S.FLOAT_COLUMNS else v


def usage_profile_by_state(extract: DataFrame) -> DataFrame:
    """Mean usage per state; each mean skips nulls and NaN."""
    return extract.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(_finite_or_null(c)).alias(name) for name, c in _USAGE]
    )


def approx_distinct_subscribers_by_state(extract: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct subscribers per state."""
    return extract.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("subscriber_id", rsd).cast("double").alias("subscribers"),
    )


def feature_means_by_label(clean: DataFrame) -> DataFrame:
    """Mean of each slot for churners (1) and non-churners (0), long form."""
    labelled = clean.withColumn("label", X.label_class("churn")).where(F.col("label").isNotNull())
    wide = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(S.FEATURES)],
    )
    stacked = wide.select(
        "label",
        "rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"))
                    for i, c in enumerate(S.FEATURES)
                ]
            )
        ),
    )
    return stacked.select("slot", "feature", F.col("label").cast("int").alias("label"), "rows", "mean")


def extract_column_profile(extract: DataFrame) -> DataFrame:
    """Nulls, NaN values and distinct non-null values of every column.

    The table is turned into (column, value-as-text) pairs and counted
    twice: per distinct value, then per column.  Each level is a partial
    aggregation, so a column with few values never moves raw rows.  Every
    column has a row, also when the extract is empty.
    """
    float_cols = set(S.FLOAT_COLUMNS)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("v"),
                (F.isnan(F.col(c)) if c in float_cols else F.lit(False)).alias("is_nan"),
            )
            for c in extract.columns
        ]
    )
    per_value = (
        extract.select(F.inline(pairs))
        .groupBy("column_name", "v", "is_nan")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = F.explode(F.array(*[F.lit(c) for c in extract.columns])).alias("column_name")
    no_rows = extract.sparkSession.range(1).select(
        names, F.lit(None).cast("string").alias("v"), F.lit(False).alias("is_nan"), F.lit(0).cast("long").alias("n")
    )
    per_column = per_value.unionByName(no_rows).groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("is_nan"), F.col("n")).otherwise(0)).alias("nan_count"),
        F.count("v").alias("distinct_count"),
    )
    return per_column.select(
        "column_name",
        F.col("total_rows").cast("long"),
        F.col("null_count").cast("long"),
        F.col("nan_count").cast("long"),
        F.col("distinct_count").cast("long"),
    )


def _best_minutes_key() -> Column:
    """Orders rows of one subscriber and month: valid day minutes first, then larger."""
    m = F.col("total_day_minutes")
    valid = m.isNotNull() & ~F.isnan(m)
    return F.struct(valid.alias("valid"), F.when(valid, m).alias("minutes"))


def one_row_per_month(extract: DataFrame) -> DataFrame:
    """One row per (subscriber, month): the one with the largest day minutes, null and NaN lowest.

    Picked with a ``max`` over a struct, a hash aggregation with map-side
    combine, instead of sorting each group.
    """
    cols = [c for c in extract.columns if c not in ("subscriber_id", "extract_date")]
    best = F.max(F.struct(_best_minutes_key().alias("k"), *[F.col(c) for c in cols])).alias("best")
    picked = extract.groupBy("subscriber_id", "extract_date").agg(best)
    return picked.select("subscriber_id", "extract_date", *[F.col(f"best.{c}").alias(c) for c in cols])


def subscriber_month_over_month(extract: DataFrame) -> DataFrame:
    """Change in day minutes and service calls since the subscriber's previous extract month.

    Rows are hash-partitioned by subscriber once; that placement serves
    both the per-month pick and the per-subscriber window, so the job
    shuffles once.  A subscriber has at most a few rows per month, so no
    partition can grow hot.
    """
    by_subscriber = extract.select(
        "subscriber_id", "extract_date", "total_day_minutes", "customer_service_calls"
    ).repartition("subscriber_id")
    monthly = one_row_per_month(by_subscriber)
    w = Window.partitionBy("subscriber_id").orderBy("extract_date")
    minutes = F.when(~F.isnan("total_day_minutes"), F.col("total_day_minutes").cast("double"))
    prev = monthly.select(
        "subscriber_id",
        "extract_date",
        F.lag("extract_date").over(w).alias("prev_extract_date"),
        minutes.alias("m"),
        F.lag(minutes).over(w).alias("prev_m"),
        F.col("customer_service_calls").alias("c"),
        F.lag("customer_service_calls").over(w).alias("prev_c"),
    )
    return prev.select(
        "subscriber_id",
        "extract_date",
        "prev_extract_date",
        (F.col("m") - F.col("prev_m")).alias("day_minutes_change"),
        (F.col("c") - F.col("prev_c")).cast("int").alias("service_calls_change"),
    )
