"""Published messages can be scored, merges take late rows, and broken inputs have defined results."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from attrition.operators import ensemble as E
from attrition.operators import extract as XT
from attrition.operators import records as R
from attrition.operators import reservations as RV
from attrition.operators import snapshot_merge as SM
from attrition.plans import model_jobs
from attrition.plans.topic_jobs import load_ensemble
from attrition.sources import tables, workspace
from tests import support

RESULT = ["state", "total_day_minutes", "total_eve_minutes", "churn_prediction"]


def test_a_corrected_row_of_a_merged_month_arrives(spark):
    schema = "subscriber_id long, extract_date date, total_day_minutes float, state string"
    month = dt.date(2026, 1, 1)
    first = spark.createDataFrame([(1, month, 10.0, "TX"), (2, month, 5.0, "NY")], schema)
    late = first.unionAll(spark.createDataFrame([(1, month, 99.0, "TX")], schema))
    path = workspace.fresh_dir(spark, "test-snapshot")
    assert [SM.merge_extract_months(x, path) for x in (first, first, late, late)] == [1, 0, 1, 0]
    assert {(r[0], r[2]) for r in SM.read_subscriber_snapshot(spark, path).collect()} == {(1, 99.0), (2, 5.0)}


def test_documents_added_to_a_merged_batch_are_counted(spark, sf001):
    store = tables.predictions(spark, sf001)
    path, fresh = workspace.fresh_dir(spark, "test-summary"), workspace.fresh_dir(spark, "test-summary")
    SM.merge_store_batches(spark, path, store.where(F.crc32("doc_id") % 10 != 0))
    assert SM.merge_store_batches(spark, path, store) > 0
    assert SM.merge_store_batches(spark, path, store) == 0
    SM.merge_store_batches(spark, fresh, store)
    rounded = lambda p: support.sorted_rows(SM.read_state_summary(spark, p).withColumn("day_minutes_sum", F.round("day_minutes_sum", 3)))
    assert rounded(path) == rounded(fresh)


#: Payloads made up for the test, and the state and day minutes they hold.
PAYLOADS = [
    (b'{"State": "TX", "Total day minutes": 1.5}', "TX", 1.5),
    (b'{"State": "TX", "Total day minutes": "x"}', "TX", None),
    (b'{"State": "TX"} tail', None, None),
    (b'{"State": "TX"}, {"State": "NY"}', None, None),
    (b'[{"State": "TX"}]', None, None),
    (b"{'State': 'TX'}", None, None),
    (b'{"State": "T\xff"}', None, None),
    (b"", None, None),
    (None, None, None),
]


def test_only_one_json_object_is_a_record(spark):
    rows = spark.createDataFrame([(i, bytearray(p) if p is not None else None) for i, (p, _, _) in enumerate(PAYLOADS)], "i int, value binary")
    found = R.decode_records(rows, keep=("i",)).orderBy("i").collect()
    assert [(r["state"], r["total_day_minutes"]) for r in found] == [(s, m) for _, s, m in PAYLOADS]


def _tree(spark, sf001, nodes):
    """``nodes``: id, left, right."""
    kind = tables.model_nodes(spark, sf001).schema
    rows = [(0, (i, 0.5, 0.0, [1.0], 1, 0.1, l, r, (0 if l >= 0 else -1, [1.0] if l >= 0 else [], -1))) for i, l, r in nodes]
    trees = spark.createDataFrame([(0, "{}", 1.0)], "treeID int, metadata string, weights double")
    return spark.createDataFrame(rows, kind), trees


def test_a_deep_tree_and_a_tree_with_a_cycle(spark, sf001):
    deep = [x for d in range(70) for x in ((2 * d, 2 * d + 1, 2 * d + 2), (2 * d + 1, -1, -1))] + [(140, -1, -1)]
    row = E.tree_summary(*_tree(spark, sf001, deep)).first()
    assert (row["depth"], row["well_formed"]) == (70, True)
    assert not E.tree_summary(*_tree(spark, sf001, [(0, 0, 0)])).first()["well_formed"]
    with pytest.raises(E.ModelMismatch):
        E.load_ensemble(*_tree(spark, sf001, [(0, 0, 0)]))


def test_reports_of_empty_tables_keep_their_fixed_rows(spark, sf001):
    extract = tables.extract(spark, sf001)
    profile = XT.extract_column_profile(extract.limit(0)).collect()
    assert sorted(r["column_name"] for r in profile) == sorted(extract.columns)
    assert {tuple(r)[1:] for r in profile} == {(0, 0, 0, 0)}
    counts = RV.counts_by_state_channel(tables.reservations(spark, sf001).limit(0))
    assert [tuple(r) for r in counts.collect()] == [("all", None, None, 0, 0)]


def test_follow_up_and_reasons_agree_with_the_scored_rows(spark, sf001):
    cells = model_jobs.churn_reasons_by_service_calls_and_plan(spark, sf001)
    scored = model_jobs.scored_extract(spark, sf001).toPandas()
    assert cells.agg(F.sum("rows")).first()[0] == len(scored)
    extract = tables.extract(spark, sf001).toPandas()
    expected = {}
    for r in tables.reservations(spark, sf001).collect():
        if r["subscriber_id"] is None or r["reserved_at"] is None:
            continue
        day = r["reserved_at"].date()
        mine = scored[(scored.subscriber_id == r["subscriber_id"]) & (scored.extract_date <= day)]
        if mine.empty or mine.sort_values(["extract_date", "p1"]).iloc[-1].margin <= 0:
            continue
        later = extract[(extract.subscriber_id == r["subscriber_id"]) & (extract.extract_date > day)]
        labels = [(str(c).lower(), d) for c, d in zip(later.churn, later.extract_date)]
        labels = [("".join(x for x in c if x.isascii() and (x.isalnum() or x in "_ ")), d) for c, d in labels]
        left = [d for c, d in labels if c == "true"]
        known = [c for c, _ in labels if c in ("true", "false")]
        expected[r["reservation_id"]] = (bool(left) if known else None, min(left, default=None))
    found = {r["reservation_id"]: (r["churned"], r["churn_date"]) for r in model_jobs.reservation_follow_up_outcome(spark, sf001).collect()}
    assert found == expected
