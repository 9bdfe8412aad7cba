"""How long subscribers stay, and which groups of them leave most."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.functions import expressions as X
from attrition.operators import extract as XT
from attrition.operators import training as TR

#: Charges repeat what the minutes say.
SEGMENT_SLOTS = [i for i, c in enumerate(S.FEATURES) if not c.endswith("_charge")]
_BOUNDS = (0.25, 0.5, 0.75)
_RANGES = len(_BOUNDS) + 1


def survival_by_plan(extract: DataFrame) -> DataFrame:
    """Share of subscribers not yet churned by months observed, per plan pair (the product-limit estimate).

    A subscriber whose last row still says ``false`` counts as at risk up to that month
    and not as staying for ever.  Rows are combined per subscriber and month first, so
    repeats change nothing; the curves themselves come from one row per plan pair and month.
    """
    monthly = (
        XT.with_label(extract)
        .groupBy("subscriber_id", F.trunc("extract_date", "month").alias("month"))
        .agg(*(F.max(X.yes_flag(c)).alias(c) for c in S.PLAN_COLUMNS), F.max("label").alias("label"))
    )
    observed = monthly.groupBy("subscriber_id").agg(
        F.min(F.struct("month", *S.PLAN_COLUMNS)).alias("start"),
        F.min(F.when(F.col("label") == 1, F.col("month"))).alias("churned_in"),
        F.max("month").alias("last"),
    )
    months = F.months_between(F.coalesce("churned_in", "last"), F.col("start.month")).cast("int")
    counts = observed.groupBy(*(F.col(f"start.{c}").alias(c) for c in S.PLAN_COLUMNS), months.alias("months")).agg(
        F.count("*").alias("subscribers"), F.count("churned_in").alias("churned")
    )
    by_plan = Window.partitionBy(*S.PLAN_COLUMNS).orderBy("months")
    at_risk = counts.withColumn("at_risk", F.sum("subscribers").over(by_plan.rowsBetween(0, Window.unboundedFollowing)))
    stayed = F.collect_list(1 - F.col("churned") / F.col("at_risk")).over(by_plan)
    return at_risk.select(
        *S.PLAN_COLUMNS, "months", "at_risk", "churned", F.aggregate(stayed, F.lit(1.0), lambda a, x: a * x).alias("surviving")
    )


def _segment_counts(combined: list[tuple[int, ...]]):
    """Counts rows and churners of every cell of every combination of slots, in one pass over a task's rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros(2 * _RANGES ** len(slots), np.int64) for slots in combined]
        for batch in batches:
            ranges = {c: batch[c].to_numpy(np.int64) for c in batch.columns}
            for slots, total in zip(combined, totals):
                cell = ranges["label"]
                for slot in slots:
                    cell = cell * _RANGES + ranges[f"r{slot}"]
                total += np.bincount(cell, minlength=len(total))
        for number, total in enumerate(totals):
            stayed, churned = total.reshape(2, -1)
            held = np.flatnonzero(stayed + churned)
            yield pd.DataFrame({"combination": number, "cell": held, "rows": (stayed + churned)[held], "churners": churned[held]})

    return count


def churn_segments(clean: DataFrame, top: int = 20, least_share: float = 0.01, least_rows: int = 30, most_slots: int = 3) -> DataFrame:
    """The segments with the highest churn rate, each made of ranges of one to ``most_slots`` features.

    A feature's ranges end at its exact quartiles.  With 14 features there are about
    25,000 cells however many rows there are, so each task counts all of them
    and only the sums are ranked.  Ties go to more rows, then to the first slots and bounds.
    """
    spark = clean.sparkSession
    rows = TR.training_rows(clean).select(
        X.label_class("churn").alias("label"), *(F.col(S.FEATURES[i]).cast("double").alias(f"v{i}") for i in SEGMENT_SLOTS)
    )
    quartiles = rows.agg(
        F.count("*").alias("n"),
        F.sum("label").alias("churners"),
        *(F.expr(f"percentile_disc({b}) WITHIN GROUP (ORDER BY v{i})").alias(f"q{i}_{k}") for i in SEGMENT_SLOTS for k, b in enumerate(_BOUNDS)),
    ).first()
    schema = "rank int, slots array<int>, lows array<double>, highs array<double>, rows bigint, churn_rate double, lift double"
    if not quartiles["n"]:
        return spark.createDataFrame([], schema)
    cuts = {i: sorted({quartiles[f"q{i}_{k}"] for k in range(len(_BOUNDS))}) for i in SEGMENT_SLOTS}
    place = lambda i: sum(((F.col(f"v{i}") > cut).cast("int") for cut in cuts[i]), F.lit(0))
    combined = [slots for n in range(1, most_slots + 1) for slots in combinations(SEGMENT_SLOTS, n)]
    cells = rows.select("label", *(place(i).alias(f"r{i}") for i in SEGMENT_SLOTS)).mapInPandas(
        _segment_counts(combined), "combination int, cell int, rows bigint, churners bigint"
    )
    least = max(least_share * quartiles["n"], least_rows)
    sums = cells.groupBy("combination", "cell").agg(F.sum("rows").alias("rows"), F.sum("churners").alias("churners")).where(F.col("rows") >= least)

    def described(row) -> tuple:
        slots, cell, lows, highs = combined[row["combination"]], row["cell"], [], []
        for slot in reversed(slots):
            cell, k = divmod(cell, _RANGES)
            edges = [None, *cuts[slot], None]
            lows.insert(0, edges[k])
            highs.insert(0, edges[k + 1])
        return list(slots), lows, highs, row["rows"], row["churners"] / row["rows"]

    found = sorted(
        map(described, sums.collect()),
        key=lambda s: (-s[4], -s[3], s[0], [(low is not None, low or 0.0) for low in s[1]]),
    )
    overall = quartiles["churners"] / quartiles["n"]
    return spark.createDataFrame([(k, *s, s[4] / overall if overall else None) for k, s in enumerate(found[:top], 1)], schema)
