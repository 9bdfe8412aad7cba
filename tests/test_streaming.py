"""Streaming jobs: the stream equals the batch result, restarts neither lose nor repeat, redelivery is stored once."""

import bisect
import datetime
import tempfile

import pytest
from pyspark.sql import functions as F
from attrition.plans import topic_jobs as T
from attrition.sources import tables
from tests import support


@pytest.fixture()
def growing_topic(spark, sf001):
    """A base folder whose topic is a folder of files that a test can add to."""
    base = tempfile.mkdtemp(prefix="topic-")
    for name in ("model_nodes", "model_trees"):
        tables.read_table(spark, sf001, name).write.parquet(f"{base}/{name}.parquet")
    messages = tables.messages(spark, sf001)
    first = messages.where(F.col("offset") % 2 == 0)
    second = messages.where(F.col("offset") % 2 == 1)
    first.write.parquet(f"{base}/usage_messages.parquet/part=0")
    return base, second


def _batch_scored(spark, base):
    return T.backfill_score_messages(spark, base)


def _keys(df):
    return sorted((r["partition"], r["offset"]) for r in df.select("partition", "offset").collect())


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_misra_gries_bounds_over_many_batches(spark, data):
    from attrition.streaming import aggregates as AG
    from attrition.streaming import heavy_hitters as HH

    base = support.dataset(data)
    states = AG.distinct_message_states(tables.messages(spark, base)).withColumn(
        "b", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(5))
    ).persist()
    k = 15
    summary = None
    for b in range(5):
        summary = HH.merge_batch(summary, states.where(F.col("b") == b).select("state"), "state", k)
        summary = spark.createDataFrame(summary.collect(), summary.schema)
    est = {r["state"]: r["count"] for r in summary.collect()}
    truth = {r["state"]: r["count"] for r in states.groupBy("state").count().collect()}
    n = sum(truth.values())
    assert len(est) <= k
    for state, true_count in truth.items():
        got = est.get(state, 0)
        assert true_count - n / (k + 1) <= got <= true_count
    states.unpersist()
