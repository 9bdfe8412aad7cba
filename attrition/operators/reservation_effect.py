"""Did a reservation keep subscribers?  A matched comparison.

Subscribers who make reservations may differ from those who do not, so each is compared
with one who was about as likely to make one in the same period and did not.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions import expressions as X
from attrition.operators import extract as XT
from attrition.operators import training as TR

_PERIOD = ["extract_date", "next_date"]
_BANDS = 256
_NORMAL_95 = 1.959964


def observed_units(extract: DataFrame, reservations: DataFrame) -> DataFrame:
    """Complete extract rows of subscribers still there, with what happened by their next labelled row.

    Adds ``next_date``, ``churned`` and ``treated``: whether the subscriber made a
    reservation from the extract date until the day before ``next_date``.
    """
    labels = XT.with_label(extract).groupBy("subscriber_id", "extract_date").agg(F.max("label").alias("label"))
    by_subscriber = Window.partitionBy("subscriber_id").orderBy("extract_date")
    follow = labels.select(
        "subscriber_id", "extract_date",
        F.lead("extract_date").over(by_subscriber).alias("next_date"), (F.lead("label").over(by_subscriber) == 1).alias("churned"),
    ).where("next_date IS NOT NULL")
    there = XT.one_row_per_month(XT.clean_extract(extract).where("churn = 'false'"))
    units = there.join(follow, ["subscriber_id", "extract_date"])
    made = reservations.select("subscriber_id", X.utc_date("reserved_at").alias("day")).distinct()
    during = (F.col("day") >= F.col("extract_date")) & (F.col("day") < F.col("next_date"))
    treated = follow.join(made, "subscriber_id").where(during).select("subscriber_id", "extract_date").distinct().withColumn("treated", F.lit(1.0))
    return units.join(treated, ["subscriber_id", "extract_date"], "left").na.fill(0.0, ["treated"])


def _with_likelihood(units: DataFrame) -> DataFrame:
    """Add ``odds``, the log-odds of making a reservation by the 18 features."""
    chance = LogisticRegression(featuresCol="features", labelCol="treated", rawPredictionCol="raw", probabilityCol="", predictionCol="guess")
    fitted = Pipeline(stages=[TR.feature_assembler(), chance]).fit(units)
    return fitted.transform(units).withColumn("odds", F.get(vector_to_array("raw"), F.lit(1)))


def nearest_controls(units: DataFrame) -> DataFrame:
    """Each treated unit with the untreated one of the same period nearest in ``odds``.

    A period can hold a large share of all rows.  It is therefore cut into bands of ``odds``;
    the nearest controls are looked up within a band, or taken from the next band that has any.
    """
    edges = sorted(set(units.approxQuantile("odds", [k / _BANDS for k in range(1, _BANDS)], 0.001)))
    cut = Bucketizer(splits=[float("-inf"), *edges, float("inf")], inputCol="odds", outputCol="band")
    control = F.when(F.col("treated") == 0, F.struct("odds", F.col("subscriber_id").alias("id"), "churned"))
    banded = cut.transform(units).select(*_PERIOD, "band", "subscriber_id", "odds", "treated", "churned", control.alias("control"))
    bands = banded.groupBy(*_PERIOD, "band").agg(F.min("control").alias("lowest"), F.max("control").alias("highest"))
    by_band = Window.partitionBy(*_PERIOD).orderBy("band")
    bands = bands.select(
        *_PERIOD, "band",
        F.last("highest", ignorenulls=True).over(by_band.rowsBetween(Window.unboundedPreceding, -1)).alias("below"),
        F.first("lowest", ignorenulls=True).over(by_band.rowsBetween(1, Window.unboundedFollowing)).alias("above"),
    )
    inside = Window.partitionBy(*_PERIOD, "band").orderBy("odds", "subscriber_id")
    near = banded.select(
        "*",
        F.last("control", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("control", ignorenulls=True).over(inside.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    ).where("treated = 1").join(bands, [*_PERIOD, "band"])
    before, after = F.coalesce("before", "below"), F.coalesce("after", "above")
    nearer = F.when(before.isNull() | (after["odds"] - F.col("odds") < F.col("odds") - before["odds"]), after).otherwise(before)
    found = near.select("subscriber_id", *_PERIOD, "churned", nearer.alias("control")).where("control IS NOT NULL")
    return found.select("subscriber_id", *_PERIOD, "churned", F.col("control.id").alias("control_id"), F.col("control.churned").alias("control_churned"))


def reservation_effect(extract: DataFrame, reservations: DataFrame) -> DataFrame:
    """Matched pairs, with the difference in churn between treated and controls and its 95% interval.

    The interval allows for controls that serve several times: differences with the same
    control vary together.
    """
    units = observed_units(extract, reservations)
    schema = "subscriber_id bigint, extract_date date, next_date date, churned boolean, control_id bigint, control_churned boolean"
    if units.select("treated").distinct().count() < 2:
        pairs = extract.sparkSession.createDataFrame([], schema)
    else:
        pairs = nearest_controls(_with_likelihood(units))
    difference = F.col("churned").cast("double") - F.col("control_churned").cast("double")
    sums = pairs.groupBy("control_id", *_PERIOD).agg(F.sum(difference).alias("total"), F.count("*").alias("n"))
    overall = sums.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).select((F.col("total") / F.col("n")).alias("effect"), "n")
    error = F.sqrt(F.sum((F.col("total") - F.col("s.n") * F.col("effect")) ** 2)) / F.first("o.n")
    spread = sums.alias("s").crossJoin(F.broadcast(overall.alias("o"))).agg(F.first("effect").alias("effect"), error.alias("error"))
    reach = F.col("error") * _NORMAL_95
    interval = spread.select("effect", (F.col("effect") - reach).alias("low"), (F.col("effect") + reach).alias("high"))
    return pairs.crossJoin(F.broadcast(interval))
