"""Jobs that use the stored ensemble and the topic-health jobs against their expected-result SQL."""

import datetime

import pytest

from attrition.operators.ensemble import ModelMismatch
from attrition.plans import model_jobs as M
from attrition.plans import model_sql as MQ
from attrition.plans import store_jobs as J
from attrition.plans import topic_jobs as T
from attrition.plans import topic_sql as TQ
from tests import support

SCORING = [
    (M.score_subscriber_extract, MQ.SCORE_SUBSCRIBER_EXTRACT_SQL),
    (M.model_confusion_matrix, MQ.MODEL_CONFUSION_MATRIX_SQL),
    (M.model_auc_on_extract, MQ.MODEL_AUC_ON_EXTRACT_SQL),
    (M.threshold_sweep, MQ.THRESHOLD_SWEEP_SQL),
    (M.calibration_by_decile, MQ.CALIBRATION_BY_DECILE_SQL),
    (M.risk_by_state_from_extract, MQ.RISK_BY_STATE_FROM_EXTRACT_SQL),
    (M.score_drift_by_month, MQ.SCORE_DRIFT_BY_MONTH_SQL),
    (M.top_risk_subscribers_by_state, MQ.TOP_RISK_SUBSCRIBERS_BY_STATE_SQL),
    (M.reservations_of_at_risk_subscribers, MQ.RESERVATIONS_OF_AT_RISK_SUBSCRIBERS_SQL),
    (M.at_risk_without_reservation, MQ.AT_RISK_WITHOUT_RESERVATION_SQL),
    (J.rescore_store_agreement, MQ.RESCORE_STORE_AGREEMENT_SQL),
    (M.cumulative_gains_by_band, MQ.CUMULATIVE_GAINS_BY_BAND_SQL),
]

CASES = [
    (M.feature_importance, MQ.FEATURE_IMPORTANCE_SQL),
    (M.model_tree_summary, MQ.MODEL_TREE_SUMMARY_SQL),
    (T.dedupe_topic_messages, TQ.DEDUPE_TOPIC_MESSAGES_SQL),
    (T.payload_retries, TQ.PAYLOAD_RETRIES_SQL),
    (T.late_message_report, TQ.LATE_MESSAGE_REPORT_SQL),
    (T.offset_gaps, TQ.OFFSET_GAPS_SQL),
    (T.partition_lag_snapshot, TQ.PARTITION_LAG_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, data):
    base = support.dataset(data)
    support.assert_same_rows(job(spark, base), support.duck(base), sql)


@pytest.mark.parametrize("job", [c[0] for c in SCORING], ids=[c[0].__name__ for c in SCORING])
def test_scoring_refuses_an_ensemble_with_conflicting_nodes(spark, job):
    # The odd tables hold a model whose trees define some node ids twice.
    with pytest.raises(ModelMismatch, match="more than once"):
        job(spark, support.dataset("odd")).collect()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_offset_blocks_give_the_same_answer(spark, data, block_size):
    from attrition.operators import topic_health as H
    from attrition.sources import tables

    messages = tables.messages(spark, support.dataset(data))
    for op in (H.late_messages, H.offset_gaps):
        whole = support.sorted_rows(op(messages))
        assert support.sorted_rows(op(messages, block_size=block_size)) == whole, op.__name__


def test_gaps_across_blocks_on_built_offsets(spark):
    from attrition.operators import topic_health as H

    # Offsets with holes inside and across blocks of 4, a copy, and a second partition.
    rows = [(0, o) for o in (0, 1, 2, 5, 6, 6, 13, 14, 15, 16, 30)] + [(1, o) for o in (3, 4, 9)]
    df = spark.createDataFrame(
        [(p, o, datetime.datetime(2026, 1, 1)) for p, o in rows], "partition int, offset long, timestamp timestamp"
    )
    got = sorted(tuple(r) for r in H.offset_gaps(df, block_size=4).collect())
    assert got == [(0, 3, 4, 2), (0, 7, 12, 6), (0, 17, 29, 13), (1, 5, 8, 4)]
