"""Jobs over the labelled monthly subscriber extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition import schema as S
from attrition.operators import extract as XT
from attrition.operators import retention as RT
from attrition.operators import snapshot_merge as SM
from attrition.operators import summaries as SU
from attrition.operators import tariffs as TF
from attrition.sources import tables
from attrition.sources import workspace
from attrition.sources.landed_files import MergedFiles


def clean_subscriber_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extract cleaned with the scorer's rules, ready to train and score."""
    return XT.clean_extract(tables.extract(spark, base_dir))


def normalize_churn_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw churn label with its normalised text, class and row count."""
    return XT.normalize_churn_label(tables.extract(spark, base_dir))


def encode_plan_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw pair of plan texts with strict and lenient 0/1 flags and its row count."""
    return XT.encode_plan_flags(tables.extract(spark, base_dir))


def assemble_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of every cleaned row's 18-slot feature vector."""
    return XT.feature_slots(XT.clean_extract(tables.extract(spark, base_dir)))


def churn_rate_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed churn rate per state over rows with a true/false label."""
    return XT.churn_rate_by_state(tables.extract(spark, base_dir))


def churn_rate_by_service_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed churn rate by number of customer service calls."""
    return XT.churn_rate_by_service_calls(tables.extract(spark, base_dir))


def churn_rate_by_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed churn rate for every grouping of the two plan flags, with subtotals."""
    return XT.churn_rate_by_plans(tables.extract(spark, base_dir))


def usage_profile_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean minutes, calls and charges per period and state, NaN and nulls skipped."""
    return XT.usage_profile_by_state(tables.extract(spark, base_dir))


def extract_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, NaN values and distinct values of every extract column."""
    return XT.extract_column_profile(tables.extract(spark, base_dir))


def approx_distinct_subscribers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and an approximate distinct-subscriber count per state."""
    return XT.approx_distinct_subscribers_by_state(tables.extract(spark, base_dir))


def feature_means_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each feature slot for churners and non-churners in the cleaned extract."""
    return XT.feature_means_by_label(XT.clean_extract(tables.extract(spark, base_dir)))


def subscriber_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in day minutes and service calls since each subscriber's previous month."""
    return XT.subscriber_month_over_month(tables.extract(spark, base_dir))


def latest_subscriber_snapshot(spark: SparkSession, base_dir: str, snapshot: str | None = None) -> DataFrame:
    """One current row per subscriber, kept by merging the extract month by month.

    A refresh of an existing ``snapshot`` reads only files that have landed or
    changed since the last one.
    """
    path = snapshot or workspace.fresh_dir(spark, "subscriber-snapshot")
    files = MergedFiles(spark, tables.table_path(base_dir, "subscriber_usage"), path)
    if files.any_new():
        SM.merge_extract_months(files.read_new(tables.extract(spark, base_dir)), path)
        files.remember()
    return SM.read_subscriber_snapshot(spark, path).select(*[f.name for f in S.EXTRACT_SCHEMA.fields])


def churn_survival_by_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of subscribers still there by months observed, for every pair of plan flags."""
    return RT.survival_by_plan(tables.extract(spark, base_dir))


def churn_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty groups of subscribers with the highest churn rate, by up to three feature ranges."""
    return RT.churn_segments(XT.clean_extract(tables.extract(spark, base_dir)))


def subscribers_kept_by_month(spark: SparkSession, base_dir: str, summaries: str | None = None) -> DataFrame:
    """About how many subscribers of each month are still there in every later one, from one stored sketch a month."""
    path = summaries or workspace.fresh_dir(spark, "monthly-subscribers")
    return SU.kept_by_month(SU.monthly_subscribers(tables.extract(spark, base_dir), path))


def charges_off_tariff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract rows and services whose charge does not fit the minutes at the usual rate."""
    return TF.charges_off_tariff(tables.extract(spark, base_dir))
