"""Extract reports against their expected-result SQL, on regular and odd data."""

import pytest

from attrition.plans import extract_jobs as J
from attrition.plans import extract_sql as Q
from tests import support

CASES = [
    (J.churn_rate_by_state, Q.CHURN_RATE_BY_STATE_SQL),
    (J.churn_rate_by_service_calls, Q.CHURN_RATE_BY_SERVICE_CALLS_SQL),
    (J.churn_rate_by_plans, Q.CHURN_RATE_BY_PLANS_SQL),
    (J.usage_profile_by_state, Q.USAGE_PROFILE_BY_STATE_SQL),
    (J.normalize_churn_label, Q.NORMALIZE_CHURN_LABEL_SQL),
    (J.encode_plan_flags, Q.ENCODE_PLAN_FLAGS_SQL),
    (J.clean_subscriber_extract, Q.CLEAN_SUBSCRIBER_EXTRACT_SQL),
    (J.assemble_feature_vectors, Q.ASSEMBLE_FEATURE_VECTORS_SQL),
    (J.feature_means_by_label, Q.FEATURE_MEANS_BY_LABEL_SQL),
    (J.extract_column_profile, Q.EXTRACT_COLUMN_PROFILE_SQL),
    (J.subscriber_month_over_month, Q.SUBSCRIBER_MONTH_OVER_MONTH_SQL),
    (J.latest_subscriber_snapshot, Q.LATEST_SUBSCRIBER_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, job, sql, data):
    base = support.dataset(data)
    support.assert_same_rows(job(spark, base), support.duck(base), sql)
