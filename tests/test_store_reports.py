"""Store and reservation reports against their expected-result SQL, on regular and odd data."""

import pytest

from attrition.plans import store_jobs as J
from attrition.plans import store_sql as Q
from tests import support

CASES = [
    (J.churn_count_by_state, Q.CHURN_COUNT_BY_STATE_SQL),
    (J.top_states_by_churn, Q.TOP_STATES_BY_CHURN_SQL),
    (J.avg_probability_by_state, Q.AVG_PROBABILITY_BY_STATE_SQL),
    (J.prediction_counts, Q.PREDICTION_COUNTS_SQL),
    (J.prediction_shares, Q.PREDICTION_SHARES_SQL),
    (J.avg_day_minutes_by_state, Q.AVG_DAY_MINUTES_BY_STATE_SQL),
    (J.top_states_by_day_minutes, Q.TOP_STATES_BY_DAY_MINUTES_SQL),
    (J.prediction_totals, Q.PREDICTION_TOTALS_SQL),
    (J.predicted_churners, Q.PREDICTED_CHURNERS_SQL),
    (J.usage_vs_prediction, Q.USAGE_VS_PREDICTION_SQL),
    (J.union_collections, Q.UNION_COLLECTIONS_SQL),
    (J.state_risk_overview, Q.STATE_RISK_OVERVIEW_SQL),
    (J.exact_median_day_minutes_by_state, Q.EXACT_MEDIAN_DAY_MINUTES_BY_STATE_SQL),
    (J.store_daily_volume, Q.STORE_DAILY_VOLUME_SQL),
    (J.dedupe_redelivered_batches, Q.DEDUPE_REDELIVERED_BATCHES_SQL),
    (J.store_batch_audit, Q.STORE_BATCH_AUDIT_SQL),
    (J.incremental_state_summary, Q.INCREMENTAL_STATE_SUMMARY_SQL),
    (J.store_consistency_check, Q.STORE_CONSISTENCY_CHECK_SQL),
    (J.reservation_counts_by_state_channel, Q.RESERVATION_COUNTS_BY_STATE_CHANNEL_SQL),
    (J.reservations_by_month_status, Q.RESERVATIONS_BY_MONTH_STATUS_SQL),
    (J.state_prediction_bias, Q.STATE_PREDICTION_BIAS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, data):
    base = support.dataset(data)
    support.assert_same_rows(job(spark, base), support.duck(base), sql)
