"""Change points of scorer runs, usage quantiles from daily summaries, and repaired predictions."""

import bisect
import datetime as dt

import pytest
from pyspark.sql import functions as F

from attrition.operators import change_points as CP
from attrition.operators import store_audit as SA
from attrition.plans import store_jobs as J
from attrition.plans import store_sql as Q
from attrition.plans.topic_jobs import load_ensemble
from attrition.sources import tables
from tests import support


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [1, 7, 4096])
def test_change_points_match_expected_sql(spark, data, block):
    base = support.dataset(data)
    found = CP.run_change_points(tables.predictions(spark, base), block)
    support.assert_same_rows(found, support.duck(base), Q.SCORER_RUN_CHANGE_POINT_SQL)


def test_a_planted_change_is_found(spark, sf001):
    some = tables.predictions(spark, sf001).dropna(subset=["total_day_minutes"]).limit(1)
    numbered = spark.range(4000).crossJoin(some.drop("batch_id", "churn_prediction", "account_length"))
    share = F.when(F.col("id") < 2500, 10).otherwise(4)
    made = numbered.select(
        *[c for c in numbered.columns if c != "id"], F.floor(F.col("id") / 50).alias("batch_id"), F.col("id").cast("int").alias("account_length"),
        F.when(F.col("id") % share == 0, "True").otherwise("False").alias("churn_prediction"),
    )
    row = CP.run_change_points(made.select(*tables.predictions(spark, sf001).columns)).first()
    assert row["changed"] and row["last_batch"] == 49 and row["share_before"] == 0.1 and row["share_after"] == 0.25


@pytest.mark.parametrize("days", [28, 3])
def test_trailing_quantiles_within_the_stated_error(spark, sf001, days):
    minutes = {}
    columns = [F.col(f"total_{s}_minutes").cast("double").alias(s) for s in ("day", "eve", "night", "intl")]
    for r in tables.predictions(spark, sf001).select(F.to_date("written_at").alias("d"), *columns).collect():
        for s in ("day", "eve", "night", "intl"):
            if r[s] is not None and r[s] == r[s]:
                minutes.setdefault((r["d"], s), []).append(r[s])
    rows = J.trailing_usage_quantiles(spark, sf001, days).collect()
    first, last = min(d for d, _ in minutes), max(d for d, _ in minutes)
    assert len(rows) == 4 * ((last - first).days + 1)
    for r in rows:
        values = sorted(v for k in range(days) for v in minutes.get((r["day"] - dt.timedelta(k), r["service"]), []))
        assert r["values"] == len(values)
        for q, found in ((0.5, r["median"]), (0.9, r["p90"])):
            if not values:
                assert found is None
                continue
            low, high = bisect.bisect_left(values, found) + 1, bisect.bisect_right(values, found)
            assert low <= high and low - 0.01 * len(values) - 1 <= q * len(values) <= high + 0.01 * len(values) + 1


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_repair_fills_what_it_can_and_nothing_else(spark, data, tmp_path):
    base = support.dataset("sf0.01")
    store, ensemble = tables.predictions(spark, support.dataset(data)), load_ensemble(spark, base)
    repaired = SA.repair_predictions(store, ensemble)
    repaired.write.parquet(str(tmp_path / "store"))
    repaired = spark.read.schema(repaired.schema).parquet(str(tmp_path / "store"))
    kept = [c for c in store.columns if c not in ("churn_prediction", "probability")]
    assert support.sorted_rows(repaired.select(*kept)) == support.sorted_rows(store.select(*kept))
    assert support.sorted_rows(repaired.where("NOT repaired").select(*store.columns)) == support.sorted_rows(
        store.join(repaired.where("NOT repaired").select("doc_id"), "doc_id", "left_semi").select(*store.columns)
    )
    done = repaired.where("repaired")
    assert done.count() > 0
    assert done.where("churn_prediction NOT IN ('True', 'False') OR size(probability) <> 2 OR abs(probability[0] + probability[1] - 1) > 1e-9").count() == 0
    again = SA.repair_predictions(repaired.select(*store.columns), ensemble)
    assert support.sorted_rows(again.select(*store.columns)) == support.sorted_rows(repaired.select(*store.columns))
