"""Reports over the reservation collection, alone and joined with current risk scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions import expressions as X


def normalize_channel(c: str = "channel"):
    """Booking channel with surrounding blanks trimmed, lower-cased; null stays null."""
    return F.lower(F.trim(F.col(c)))


def counts_by_state_channel(reservations: DataFrame) -> DataFrame:
    """Reservations and cancellations per (state, channel), per state, and overall.

    Rows are counted once per state and channel; the coarser levels add up
    those counts.  The overall row is there for an empty collection too.
    """
    counts = reservations.groupBy("state", normalize_channel().alias("channel")).agg(
        F.count(F.lit(1)).alias("reservations"), F.count_if(F.col("status") == "cancelled").alias("cancelled")
    )

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).alias(column)

    sums = [total("reservations"), total("cancelled")]
    nothing = F.lit(None).cast("string")
    columns = ["state", "channel", "reservations", "cancelled"]
    per_state = counts.groupBy("state").agg(*sums).withColumn("channel", nothing)
    overall = counts.agg(*sums).withColumns({"state": nothing, "channel": nothing})
    return (
        counts.select(F.lit("state_channel").alias("level"), *columns)
        .unionAll(per_state.select(F.lit("state"), *columns))
        .unionAll(overall.select(F.lit("all"), *columns))
    )


def by_month_status(reservations: DataFrame) -> DataFrame:
    return reservations.groupBy(X.utc_month("reserved_at").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.count_distinct("subscriber_id").alias("subscribers"),
        F.count("note").alias("with_note"),
    )


def of_at_risk_subscribers(reservations: DataFrame, current: DataFrame) -> DataFrame:
    """Reservations whose subscriber's current scored row predicts churn.

    ``current`` holds one row per subscriber; both sides are shuffled on
    subscriber_id (or the small side broadcast when Spark measures it
    small), and adaptive execution splits a hot subscriber's partition.
    """
    at_risk = current.where(F.col("margin") > 0).select("subscriber_id", "extract_date", "p1")
    return reservations.join(at_risk, "subscriber_id", "inner").select(
        "reservation_id", "subscriber_id", "reserved_at", "channel", "status", "extract_date", "p1"
    )


def at_risk_without_reservation(reservations: DataFrame, current: DataFrame) -> DataFrame:
    """At-risk subscribers with no reservation at all (an anti join on the reserving ids).

    Reserving ids are reduced to distinct non-null values before the join,
    so the shuffle carries one row per subscriber, not per reservation.
    """
    at_risk = current.where(F.col("margin") > 0).select("subscriber_id", "state", "extract_date", "p1")
    reserving = reservations.where(F.col("subscriber_id").isNotNull()).select("subscriber_id").distinct()
    return at_risk.join(reserving, "subscriber_id", "left_anti")


def follow_up_outcome(reservations: DataFrame, scored: DataFrame, extract: DataFrame) -> DataFrame:
    """For each reservation of a subscriber at risk that day, whether a later extract month shows churn.

    ``scored`` holds the scored rows of ``extract``.  The row in force is the
    latest one up to the day of the reservation, ties to the higher
    probability; later months count whether complete or not.
    """
    made = reservations.where(F.col("subscriber_id").isNotNull()).select(
        "reservation_id", "subscriber_id", "status", X.utc_date("reserved_at").alias("day")
    )
    in_force = (
        made.join(scored.select("subscriber_id", "extract_date", "p1", "margin"), "subscriber_id")
        .where("extract_date <= day")
        .groupBy("reservation_id", "subscriber_id", "status", "day")
        .agg(F.max(F.struct("extract_date", "p1", "margin")).alias("row"))
        .where("row.margin > 0")
    )
    outcomes = extract.select(
        F.col("subscriber_id").alias("who"),
        F.col("extract_date").alias("month"),
        (X.label_class(X.normalize_label("churn")) == 1).alias("left"),
    ).where(F.col("left").isNotNull())
    return (
        in_force.join(outcomes, (F.col("subscriber_id") == F.col("who")) & (F.col("month") > F.col("day")), "left")
        .groupBy("reservation_id", "subscriber_id", "status", F.col("row.p1").alias("p1"))
        .agg(F.max("left").alias("churned"), F.min(F.when(F.col("left"), F.col("month"))).alias("churn_date"))
    )
