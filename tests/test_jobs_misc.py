"""Training, approximate reports, merges, publishing and replay, store laws."""

import collections
import json
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from attrition.operators import snapshot_merge as SM
from attrition.operators import training as TR
from attrition.operators.ensemble import ModelMismatch
from attrition.plans import extract_jobs as XJ
from attrition.plans import model_jobs as MJ
from attrition.plans import store_jobs as SJ
from attrition.plans import topic_jobs as TJ
from attrition.sources import tables
from tests import brute_force_decoder as ref
from tests import support


def rank_auc(scores, labels) -> float:
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    neg_sorted = np.sort(np.array(neg))
    wins = 0.0
    for p in pos:
        lo = np.searchsorted(neg_sorted, p, side="left")
        hi = np.searchsorted(neg_sorted, p, side="right")
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_train_save_reload_and_score(spark, sf001):
    model_dir = tempfile.mkdtemp(prefix="model-") + "/m"
    out = MJ.train_churn_model(spark, sf001, model_dir=model_dir).collect()
    clean = XJ.clean_subscriber_extract(spark, sf001)
    assert len(out) == clean.where(F.col("churn").isin("true", "false")).count()
    auc = rank_auc([r["p1"] for r in out], [int(r["label"]) for r in out])
    assert auc >= 0.75
    assert all(r["prediction"] == (1.0 if r["p1"] > 0.5 else 0.0) for r in out)
    model = TR.model_load(model_dir)
    assert model.stages[-1].numFeatures == 18
    with pytest.raises(ModelMismatch):
        TR.model_load(model_dir, num_features=16)


def test_trained_model_on_latest_extract(spark, sf001):
    out = MJ.score_extract_with_trained_model(spark, sf001).collect()
    latest = {}
    for r in XJ.clean_subscriber_extract(spark, sf001).collect():
        cur = latest.get(r["subscriber_id"])
        if cur is None or r["extract_date"] > cur["extract_date"]:
            latest[r["subscriber_id"]] = r
    assert {r["subscriber_id"] for r in out} == set(latest)
    assert all(r["extract_date"] == latest[r["subscriber_id"]]["extract_date"] for r in out)
    labelled = [(r["p1"], latest[r["subscriber_id"]]["churn"]) for r in out]
    labelled = [(p, 1 if c == "true" else 0) for p, c in labelled if c in ("true", "false")]
    assert rank_auc([p for p, _ in labelled], [y for _, y in labelled]) >= 0.75


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data):
    base = support.dataset(data)
    got = {r["state"]: r for r in XJ.approx_distinct_subscribers_by_state(spark, base).collect()}
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    for r in pq.read_table(f"{base}/subscriber_usage.parquet", columns=["state", "subscriber_id"]).to_pylist():
        exact[r["state"]].add(r["subscriber_id"])
        rows[r["state"]] += 1
    assert set(got) == set(exact)
    for state, ids in exact.items():
        assert got[state]["rows"] == rows[state]
        assert abs(got[state]["subscribers"] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bounds(spark, data):
    base = support.dataset(data)
    values = collections.defaultdict(list)
    for r in pq.read_table(f"{base}/prediction_store.parquet", columns=["state", "total_day_minutes"]).to_pylist():
        values[r["state"]]
        if r["total_day_minutes"] is not None:
            values[r["state"]].append(float(np.float32(r["total_day_minutes"])))
    for r in SJ.approx_day_minutes_quantiles_by_state(spark, base).collect():
        vs = sorted(values[r["state"]])
        n = len(vs)
        assert r["values"] == n
        if n == 0:
            assert r["median"] is None and r["p90"] is None
            continue
        for q, got in ((0.5, r["median"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (r["state"], got)
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_snapshot_merge_is_idempotent_and_order_safe(spark, sf001):
    extract = tables.extract(spark, sf001)
    path = tempfile.mkdtemp(prefix="snap-") + "/s"
    months = sorted(r[0] for r in extract.select("extract_date").distinct().collect())
    # Merge the newest month first, then the rest, then everything again.
    assert SM.merge_extract_months(extract.where(F.col("extract_date") == months[-1]), path) == 1
    assert SM.merge_extract_months(extract, path) == len(months) - 1
    before = support.sorted_rows(SM.read_subscriber_snapshot(spark, path))
    assert SM.merge_extract_months(extract, path) == 0
    after = support.sorted_rows(SM.read_subscriber_snapshot(spark, path))
    assert before == after
    one_pass = XJ.latest_subscriber_snapshot(spark, sf001)
    assert support.sorted_rows(one_pass.select(*SM.read_subscriber_snapshot(spark, path).columns)) == before


def test_state_summary_merges_in_runs_and_resumes(spark, sf001):
    store = tables.predictions(spark, sf001)
    times = sorted(r[0] for r in store.select("written_at").collect())
    middle = times[len(times) // 2]
    path = tempfile.mkdtemp(prefix="summary-") + "/s"
    first = SM.merge_store_batches(spark, path, store, until=middle)
    rest = SM.merge_store_batches(spark, path, store)
    assert first > 0 and rest > 0
    assert SM.merge_store_batches(spark, path, store) == 0
    incremental = support.sorted_rows(SM.read_state_summary(spark, path))
    whole = SJ.incremental_state_summary(spark, sf001, max_batches=None)
    assert incremental == support.sorted_rows(whole)
    stepwise = SJ.incremental_state_summary(spark, sf001, max_batches=40)
    assert incremental == support.sorted_rows(stepwise)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_dedupe_redelivered_is_idempotent(spark, data):
    base = support.dataset(data)
    once = SJ.dedupe_redelivered_batches(spark, base)
    folder = tempfile.mkdtemp(prefix="dedup-")
    once.write.parquet(f"{folder}/prediction_store.parquet")
    twice = SJ.dedupe_redelivered_batches(spark, folder)
    a = support.sorted_rows(once)
    b = support.sorted_rows(twice)
    assert a == b
    audit = SJ.store_batch_audit(spark, folder).collect()
    assert not any(r["redelivered"] for r in audit)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_state_code_anomalies(spark, data):
    base = support.dataset(data)
    expected = collections.Counter()

    def odd_state(v):
        return v is None or not (len(v) == 2 and all("A" <= ch <= "Z" for ch in v))

    for table in ("subscriber_usage", "prediction_store", "reservation_store"):
        for r in pq.read_table(f"{base}/{table}.parquet", columns=["state"]).to_pylist():
            if odd_state(r["state"]):
                expected[(table, None if r["state"] is None else r["state"][:40])] += 1
    for m in ref.distinct_messages(base).values():
        obj = ref.parse_object(m["value"])
        if obj is not None and isinstance(obj.get("State"), str) and odd_state(obj["State"]):
            expected[("usage_messages", obj["State"][:40])] += 1
    got = {(r["source"], r["value"]): r["rows"] for r in TJ.state_code_anomalies(spark, base).collect()}
    assert got == dict(expected)


def test_lenient_scoring_keeps_unlabelled_rows(spark, sf001):
    strict = TJ.backfill_score_messages(spark, sf001).count()
    lenient = TJ.score_messages_lenient(spark, sf001)
    assert lenient.count() >= strict
    messages = ref.distinct_messages(sf001)
    for r in lenient.limit(500).collect():
        raw = ref.decode(messages[(r["partition"], r["offset"])]["value"])
        plan = raw["international_plan"]
        assert r["international_plan"] == (1 if plan is not None and plan.strip().lower() == "yes" else 0)


def test_trained_model_generalises_to_held_out_subscribers(spark, sf001):
    clean = XJ.clean_subscriber_extract(spark, sf001)
    held = F.pmod(F.xxhash64("subscriber_id"), F.lit(5)) == 0
    model = TR.gbt_train(clean.where(~held))
    scored = TR.gbt_score(TR.training_rows(clean.where(held)), model).collect()
    auc = rank_auc([r["p1"] for r in scored], [1 if r["churn"] == "true" else 0 for r in scored])
    assert auc >= 0.75


def test_dashboard_refresh_writes_every_report(spark, sf001):
    from attrition.operators import reports as RP

    index = {r["report"]: r for r in SJ.dashboard_reports(spark, sf001).collect()}
    store = tables.predictions(spark, sf001)
    colls = SJ.collections(spark, sf001)
    expected = {
        "churn_by_state": RP.top_states_by_churn(store),
        "probability_heatmap": RP.avg_probability_by_state(store),
        "prediction_chart": RP.prediction_counts(store),
        "prediction_pie": RP.prediction_shares(store),
        "avg_day_minutes_by_state": RP.top_states_by_day_minutes(store),
        "prediction_scatter": RP.usage_vs_prediction(store),
        "count_documents": RP.prediction_totals(colls),
        "churn_predictions_true": RP.predicted_churners(colls),
    }
    assert set(expected) <= set(index)
    for name, df in expected.items():
        written = spark.read.parquet(index[name]["location"])
        assert index[name]["rows"] == written.count()
        assert support.sorted_rows(written) == support.sorted_rows(df), name
