"""Explanations, drift, live accuracy, recovered messages and retraining."""

import collections
import datetime
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.operators import drift as DR
from attrition.operators import recovery as RC
from attrition.operators import training as TR
from attrition.plans import extract_jobs as XJ
from attrition.plans import model_jobs as MJ
from attrition.plans import topic_jobs as TJ
from attrition.sources import tables

# A subscriber record made up for the tests.
RECORD = {w: 1 for w in S.WIRE_NAMES} | {
    "State": "TX", "International plan": "yes", "Voice mail plan": "no", "Total day minutes": 180.5, "Churn": "False",
}


def test_contributions_follow_every_path_and_add_up_to_the_margin(spark, sf001):
    trees = {r["treeID"]: r["weights"] for r in tables.model_trees(spark, sf001).collect()}
    nodes = {(r["treeID"], r["nodeData"]["id"]): r["nodeData"] for r in tables.model_nodes(spark, sf001).collect()}
    root = sum(w * nodes[t, 0]["prediction"] for t, w in trees.items())
    best = {}
    for r in MJ.scored_extract(spark, sf001).collect():
        key = (r["extract_date"], r["p1"], r["total_day_minutes"])
        if r["subscriber_id"] not in best or key > best[r["subscriber_id"]][0]:
            best[r["subscriber_id"]] = (key, r)
    at_risk = {i: r for i, (_, r) in best.items() if r["margin"] > 0}

    got = collections.defaultdict(dict)
    for r in MJ.explain_at_risk_subscribers(spark, sf001).collect():
        assert r["feature"] == S.FEATURES[r["slot"]]
        got[r["subscriber_id"]][r["slot"]] = (r["value"], r["contribution"])
    assert set(got) == set(at_risk) and at_risk
    for subscriber, row in at_risk.items():
        want = [0.0] * 18
        for t, w in trees.items():
            node = nodes[t, 0]
            while node["leftChild"] >= 0:
                slot = node["split"]["featureIndex"]
                left = row[S.FEATURES[slot]] <= node["split"]["leftCategoriesOrThreshold"][0]
                child = nodes[t, node["leftChild"] if left else node["rightChild"]]
                want[slot] += w * (child["prediction"] - node["prediction"])
                node = child
        shares = [got[subscriber][i][1] for i in range(18)]
        assert shares == pytest.approx(want, abs=2e-12)
        assert root + sum(shares) == pytest.approx(row["margin"], abs=1e-9)
        assert [got[subscriber][i][0] for i in range(18)] == [row[c] for c in S.FEATURES]


def _largest_gap(a, b):
    points = np.unique(np.concatenate([a, b]))
    up_to = [np.searchsorted(np.sort(x), points, side="right") / len(x) for x in (a, b)]
    return float(np.max(np.abs(up_to[0] - up_to[1])))


def test_drift_is_the_largest_gap_between_distributions(spark, sf001):
    extract = XJ.clean_subscriber_extract(spark, sf001).toPandas()
    times = {(r["partition"], r["offset"]): r["m"] for r in tables.messages(spark, sf001).select(
        "partition", "offset", F.date_format("timestamp", "yyyy-MM-01").alias("m")).collect()}
    live = TJ.clean_message_records(spark, sf001).toPandas()
    live["month"] = [times[k] for k in zip(live["partition"], live["offset"])]
    got = {(str(r["month"]), r["slot"]): r for r in TJ.feature_drift_by_month(spark, sf001).collect()}
    assert len(got) == 18 * live["month"].nunique()
    for month, rows in live.groupby("month"):
        for slot, c in enumerate(S.FEATURES):
            r = got[month, slot]
            assert (r["feature"], r["messages"]) == (c, len(rows))
            assert r["distance"] == pytest.approx(_largest_gap(rows[c].to_numpy(float), extract[c].to_numpy(float)))


def test_drift_of_equal_infinite_negative_and_missing_values(spark):
    row = "timestamp timestamp, " + ", ".join(f"{c} double" for c in S.FEATURES)
    at = datetime.datetime(2026, 3, 5)
    values = [-5.0, -5.0, -0.5, 0.0, 3.0, float("inf")]
    live = spark.createDataFrame([(at, *[v] * 18) for v in values], row)
    assert {r["distance"] for r in DR.feature_drift(live, live).collect()} == {0.0}
    shifted = live.withColumns({c: F.col(c) - 1 for c in S.FEATURES})
    want = _largest_gap(np.array(values), np.array(values) - 1)
    assert [r["distance"] for r in DR.feature_drift(live, shifted).collect()] == pytest.approx([want] * 18)
    assert {r["distance"] for r in DR.feature_drift(live, live.limit(0)).collect()} == {None}
    assert DR.feature_drift(live.limit(0), live).count() == 0


def _recovered(spark, payloads):
    at = datetime.datetime(2026, 1, 1)
    rows = [(0, i, at, 0, None, bytearray(p.encode()), "t") for i, p in enumerate(payloads)]
    return {r["offset"]: r for r in RC.recover_records(spark.createDataFrame(rows, S.MESSAGE_SCHEMA)).collect()}


def test_repairs_of_made_up_payloads(spark):
    def without(name, **more):
        return json.dumps({k: v for k, v in RECORD.items() if k != name} | more)

    mendable = {
        json.dumps(RECORD | {"Account length": 12.0}): (["Account length"], "account_length", 12),
        json.dumps(RECORD | {"Account length": "1.2e1"}): (["Account length"], "account_length", 12),
        json.dumps(RECORD | {"Total day minutes": "12.5"}): (["Total day minutes"], "total_day_minutes", 12.5),
        without("State", STATE="CA"): (["State"], "state", "CA"),
        without("Area code", **{"area CODE": 415.0, "Churn": "True."}): (["Area code"], "churn", "true"),
        without("Voice mail plan", **{"voice mail plan": "yes", "Area code": 4.0}): (
            ["Area code", "Voice mail plan"], "voice_mail_plan", 1,
        ),
    }
    lost = [
        json.dumps(RECORD),
        json.dumps([RECORD]),
        json.dumps(RECORD | {"Account length": 12.0})[:-1],
        without("State"),
        without("State", STATE="CA", state="CA"),
        json.dumps(RECORD | {"State": None, "state": "CA"}),
        *[json.dumps(RECORD | {"Account length": bad}) for bad in (1.5, "01", " 1", "1 ", "1\n", "", True, None, [1], 2**31, "2147483648.0", "1e-30", "1e99")],
        *[json.dumps(RECORD | {"Total day minutes": bad}) for bad in ("1f", "+1", ".5", "1.", "NaN", None)],
    ]
    got = _recovered(spark, [*mendable, *lost])
    assert sorted(got) == list(range(len(mendable))), [lost[i - len(mendable)] for i in got if i >= len(mendable)]
    for i, (repaired, column, value) in enumerate(mendable.values()):
        assert (got[i]["repaired"], got[i][column]) == (repaired, value)


def test_retrained_model_is_judged_on_the_latest_month(spark, sf001, tmp_path):
    target = str(tmp_path / "model")
    out = MJ.retrain_and_promote_model(spark, sf001, target).collect()
    clean = TR.training_rows(XJ.clean_subscriber_extract(spark, sf001)).collect()
    latest = max(r["extract_date"] for r in clean)
    assert sorted(r["subscriber_id"] for r in out) == sorted(r["subscriber_id"] for r in clean if r["extract_date"] == latest)
    assert {r["extract_date"] for r in out} == {latest}

    def auc(column):
        pairs = [(a[column], b[column]) for a in out for b in out if a["label"] > b["label"]]
        return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)

    better = auc("p1_new") > auc("p1_stored")
    assert {r["promoted"] for r in out} == {"new" if better else "stored"}
    assert os.path.exists(target) == better
    if better:
        assert TR.model_load(target).stages[-1].numFeatures == 18
