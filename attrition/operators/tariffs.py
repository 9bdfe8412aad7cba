"""Extract rows whose charge does not fit their minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators.summaries import SERVICES

#: Charges are rounded to cents.
_CENT = 0.01


def charges_off_tariff(extract: DataFrame) -> DataFrame:
    """Each row and service whose charge is over a cent away from the service's usual rate.

    The rate is the exact median of charge by minutes.  Minutes come in tenths and
    charges in cents, so few ratios are distinct; they are counted first, and the
    median is taken over the counts.
    """
    number = lambda s, kind: F.col(f"total_{s}_{kind}").cast("double")
    services = [F.struct(F.lit(s).alias("service"), number(s, "minutes").alias("minutes"), number(s, "charge").alias("charge")) for s in SERVICES]
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = extract.select("subscriber_id", "extract_date", F.inline(F.array(*services))).where(finite("minutes") & finite("charge"))
    ratios = rows.where("minutes > 0").groupBy("service", (F.col("charge") / F.col("minutes")).alias("ratio")).agg(F.count("*").alias("n"))
    rates = ratios.groupBy("service").agg(F.round(F.expr("percentile(ratio, 0.5, n)"), 3).alias("rate"))
    expected = rows.join(rates, "service").withColumn("expected", F.col("rate") * F.col("minutes"))
    return expected.where(F.abs(F.col("charge") - F.col("expected")) > _CENT).select(
        "subscriber_id", "extract_date", "service", "minutes", "charge", "rate", "expected"
    )
