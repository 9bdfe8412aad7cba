"""Integrity of the prediction store: redelivered batches, bad documents, model drift.

Two documents are copies when their run, batch, 19 inputs, class and
probability are all equal (nulls equal nulls, NaN equals NaN).  Grouping
on those columns gives exactly that equality: Spark normalises NaN and
treats nulls as one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.operators import ensemble as E
from attrition.operators import records as R

COPY_KEY = ["stream_id", "batch_id", *S.STORED_INPUTS, "churn_prediction", "probability"]
STORE_COLUMNS = [f.name for f in S.PREDICTION_SCHEMA.fields]


def _keep_first_write(store: DataFrame) -> DataFrame:
    others = [c for c in STORE_COLUMNS if c not in ("written_at", "doc_id")]
    kept = store.groupBy(*COPY_KEY).agg(
        F.min(F.struct("written_at", "doc_id", *[F.col(c).alias(f"_{c}") for c in others])).alias("k")
    )
    return kept.select(
        *[
            F.col(f"k.{c}").alias(c) if c in ("written_at", "doc_id") else F.col(f"k._{c}").alias(c)
            for c in STORE_COLUMNS
        ]
    )


def dedupe_redelivered(store: DataFrame) -> DataFrame:
    """One document per set of copies: the earliest written, ties to the smallest doc_id.

    One aggregation with map-side combine, so even a very large set of copies
    never lands in one task as raw rows.  Values come from the kept row, not
    from the grouping key, so they are returned unchanged.
    """
    return _keep_first_write(store)


def batch_audit(store: DataFrame) -> DataFrame:
    """Per run and batch: documents, distinct records, first and last write, redelivery flag."""
    copies = store.groupBy(*COPY_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("written_at").alias("first"), F.max("written_at").alias("last")
    )
    per_batch = copies.groupBy("stream_id", "batch_id").agg(
        F.sum("n").alias("documents"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.min("first").alias("first_written_at"),
        F.max("last").alias("last_written_at"),
    )
    return per_batch.withColumn("redelivered", F.col("documents") > F.col("distinct_records"))


def consistency_problem(tolerance: float = 1e-9) -> Column:
    """First failed check of a stored document, or null when it passes all of them."""
    cls = F.col("churn_prediction")
    prob = F.col("probability")
    p0, p1 = F.get(prob, 0), F.get(prob, 1)
    bad_sum = (
        (F.abs(p0 + p1 - F.lit(1.0)) > F.lit(tolerance))
        | F.isnan(p0)
        | F.isnan(p1)
        | (p0 < 0)
        | (p0 > 1)
        | (p1 < 0)
        | (p1 > 1)
        | p0.isNull()
        | p1.isNull()
    )
    return (
        F.when(cls.isNull() | ~cls.isin("True", "False"), F.lit("bad_class"))
        .when(prob.isNull(), F.lit("no_probability"))
        .when(F.size(prob) != 2, F.lit("short_probability"))
        .when(bad_sum, F.lit("bad_sum"))
        .when(((cls == "True") & (p1 < 0.5)) | ((cls == "False") & (p1 > 0.5)), F.lit("class_mismatch"))
    )


def consistency_check(store: DataFrame) -> DataFrame:
    """Documents failing a check, with the first failing check as ``problem``."""
    return (
        store.select("doc_id", "stream_id", "batch_id", consistency_problem().alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def rescore_agreement(store: DataFrame, ensemble: E.Ensemble) -> DataFrame:
    """Per run: how often the stored class agrees with the current ensemble's class.

    Only rescorable documents (all 18 slots present, no NaN) are rescored;
    the score is a column expression evaluated only on those rows.
    """
    rescorable = R.complete_condition(S.FEATURES)
    scored = E.score(store.withColumn("_ok", rescorable), ensemble)
    new_class = F.when(F.col("margin") > 0, F.lit("True")).otherwise(F.lit("False"))
    ok = F.col("_ok")
    agree = ok & (F.col("churn_prediction") == new_class)
    stored_p1 = F.when(F.size("probability") == 2, F.get(F.col("probability"), 1))
    return scored.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(ok).alias("rescored"),
        F.count_if(F.coalesce(agree, F.lit(False))).alias("agree"),
        (F.count_if(ok) - F.count_if(F.coalesce(agree, F.lit(False)))).alias("disagree"),
        F.avg(F.when(ok, F.abs(stored_p1 - F.col("p1")))).alias("mean_abs_diff"),
    )


def state_summary_delta(batches: DataFrame) -> DataFrame:
    """Per batch and state, the contribution of stored batches, copies counted once."""
    distinct = batches.groupBy(*COPY_KEY).agg(F.max("written_at").alias("written_at"))
    minutes = F.col("total_day_minutes").cast("double")
    return distinct.groupBy("stream_id", "batch_id", "state").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("churn_prediction") == "True").alias("churn_count"),
        F.sum(minutes).alias("day_minutes_sum"),
        F.count(minutes).alias("day_minutes_n"),
        F.max("written_at").alias("last_batch_written_at"),
    )



def repair_predictions(store: DataFrame, ensemble: E.Ensemble) -> DataFrame:
    """The store with unsound documents scored anew where their 18 inputs are complete.

    A document is sound if its class is ``True`` or ``False`` and its probability has two
    numbers.  All other columns stay as they are; ``stored_prediction`` is the class as it
    was, and ``repaired`` tells which documents changed.
    """
    number = lambda i: F.coalesce(~F.isnan(F.get("probability", F.lit(i))), F.lit(False))
    known = F.coalesce(F.col("churn_prediction").isin("True", "False"), F.lit(False))
    sound = known & F.coalesce(F.size("probability") == 2, F.lit(False)) & number(0) & number(1)
    marked = store.withColumn("stored_prediction", F.col("churn_prediction")).withColumn("repaired", ~sound & R.complete_condition(S.FEATURES))
    anew = E.label_prediction(E.score(marked.where("repaired"), ensemble)).select(*marked.columns)
    return marked.where(~F.col("repaired")).unionByName(anew)
