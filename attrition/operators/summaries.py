"""Small stored summaries per month or day that answer later questions without the raw rows.

A summary table is a folder with one part per month or day.  A refresh counts the
rows of each, and writes anew only those whose count is new; all others keep their part.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions import expressions as X
from attrition.sources import files

SERVICES = ("day", "eve", "night", "intl")
#: 2^15 hashes a month: a standard error of about 0.6% of the subscribers counted.
_LOG_HASHES = 15
#: Ranks within about 0.4% at this size.
_KLL_SIZE = 800


def refresh(rows: DataFrame, key: str, path: str, summarise: Callable[[DataFrame], DataFrame], raw: str, starts: Callable[[dt.date], object]) -> DataFrame:
    """Bring the summaries at ``path`` up to date with ``rows``, and return all of them.

    ``key`` is the date that parts the summaries.  ``raw`` is the stored column it comes from and
    ``starts`` gives that column's value at the beginning of a date, so that a scan skips older files.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(key).agg(F.count("*").alias("rows")).where(F.col(key).isNotNull())
    new, kept = counts, files.exists(spark, path)
    if kept:
        new = counts.join(spark.read.parquet(path).select(key, "rows").distinct(), [key, "rows"], "left_anti")
    dates = sorted(r[0] for r in new.select(key).collect())
    if not dates and not kept:
        return summarise(rows.limit(0)).join(counts, key)
    if dates:
        own = rows.where((F.col(raw) >= F.lit(starts(dates[0]))) & F.col(key).isin(dates))
        written = summarise(own).join(F.broadcast(counts), key).write.option("partitionOverwriteMode", "dynamic")
        written.mode("overwrite").partitionBy(key).parquet(path)
    return spark.read.parquet(path)


def monthly_subscribers(extract: DataFrame, path: str) -> DataFrame:
    """One theta sketch of the subscribers of each extract month, kept at ``path``."""
    months = extract.select("subscriber_id", "extract_date", F.trunc("extract_date", "month").alias("month"))
    sketch = lambda own: own.groupBy("month").agg(F.theta_sketch_agg("subscriber_id", _LOG_HASHES).alias("sketch"))
    return refresh(months, "month", path, sketch, "extract_date", lambda date: date)


def kept_by_month(sketches: DataFrame) -> DataFrame:
    """For each pair of months, about how many subscribers of the first are still there in the second."""
    later = sketches.select(F.col("month").alias("later_month"), F.col("sketch").alias("later"))
    pairs = sketches.join(later, F.col("month") < F.col("later_month"))
    counted = pairs.select(
        "month", "later_month",
        F.theta_sketch_estimate("sketch").alias("subscribers"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", "later")).alias("kept"),
    )
    return counted.withColumn("kept_share", F.col("kept") / F.col("subscribers"))


def daily_usage(store: DataFrame, path: str) -> DataFrame:
    """Number and KLL sketch of the minutes of each service and UTC day, kept at ``path``."""
    minutes = lambda s: F.col(f"total_{s}_minutes").cast("double")
    services = F.array(*(F.struct(F.lit(s).alias("service"), F.when(~F.isnan(minutes(s)), minutes(s)).alias("minutes")) for s in SERVICES))
    days = store.select("written_at", X.utc_date("written_at").alias("day"), services.alias("services"))

    def summarise(own: DataFrame) -> DataFrame:
        each = own.select("day", F.inline("services"))
        return each.groupBy("day", "service").agg(F.count("minutes").alias("values"), F.kll_sketch_agg_double("minutes", _KLL_SIZE).alias("sketch"))

    midnight = lambda date: dt.datetime.combine(date, dt.time(), dt.timezone.utc)
    return refresh(days, "day", path, summarise, "written_at", midnight)


def trailing_quantiles(daily: DataFrame, days: int = 28) -> DataFrame:
    """Median and 90th percentile of each service's minutes over the ``days`` days up to every day.

    Only the daily summaries are read; the period may have any length.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = span.select(F.explode(F.sequence("first", "last")).alias("day"), F.explode(F.array(*map(F.lit, SERVICES))).alias("service"))
    until = F.date_add("day", days - 1)
    reached = daily.where(F.col("values") > 0).select(F.explode(F.sequence(F.col("day"), until)).alias("day"), "service", "values", "sketch")
    merged = reached.groupBy("day", "service").agg(F.sum("values").alias("values"), F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
    quantile = lambda q: F.when(F.col("values") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return every.join(merged, ["day", "service"], "left").select(
        "day", "service", F.coalesce("values", F.lit(0)).cast("long").alias("values"), quantile(0.5).alias("median"), quantile(0.9).alias("p90")
    )
