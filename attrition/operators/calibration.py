"""Churn probabilities corrected to match observed churn."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(rows: DataFrame) -> IsotonicRegressionModel | None:
    """The never falling function of ``p1`` with the least squared error from ``label``; None without rows.

    Rows with equal probability are combined first, so the fit sees each value once, by its weight.
    """
    points = rows.groupBy("p1").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="p1", labelCol="label", weightCol="weight", predictionCol="calibrated").fit(points)


def calibrate(rows: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """Add ``calibrated``: straight lines between learnt probabilities, level beyond them; null without a model."""
    return rows.withColumn("calibrated", F.lit(None).cast("double")) if model is None else model.transform(rows)


def squared_errors(calibrated: DataFrame) -> DataFrame:
    """One row: mean squared error of the probability as it was and as calibrated."""
    error = lambda c: F.avg((F.col(c) - F.col("label")) ** 2)
    return calibrated.agg(F.count("*").alias("rows"), error("p1").alias("error_before"), error("calibrated").alias("error_after"))
