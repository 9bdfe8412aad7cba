"""SQL stating the expected result of the store reports, for DuckDB over the landed tables as views.

Each statement states independently what its job in ``store_jobs``
returns; the tests run both and compare.
"""

CHURN_COUNT_BY_STATE_SQL = """
SELECT state, count(*) FILTER (WHERE churn_prediction = 'True') AS churn_count
FROM prediction_store GROUP BY state
"""

TOP_STATES_BY_CHURN_SQL = """
WITH c AS (
  SELECT state, count(*) FILTER (WHERE churn_prediction = 'True') AS churn_count
  FROM prediction_store GROUP BY state
)
SELECT CAST(row_number() OVER (ORDER BY churn_count DESC, state ASC NULLS FIRST) AS INTEGER) AS rank,
       state, churn_count
FROM c ORDER BY churn_count DESC, state ASC NULLS FIRST LIMIT 10
"""

AVG_PROBABILITY_BY_STATE_SQL = """
SELECT state, avg(CASE WHEN len(probability) >= 2 THEN probability[2] END) AS average_probability
FROM prediction_store GROUP BY state
"""

PREDICTION_COUNTS_SQL = """
SELECT churn_prediction, count(*) AS count FROM prediction_store GROUP BY churn_prediction
"""

PREDICTION_SHARES_SQL = """
WITH c AS (SELECT churn_prediction, count(*) AS count FROM prediction_store GROUP BY churn_prediction)
SELECT churn_prediction,
       'Prédiction ' || coalesce(churn_prediction, 'None') AS caption,
       count,
       CAST(round(CAST(count AS DECIMAL(38, 12)) * 100 / sum(count) OVER (), 1) AS DOUBLE) AS percent
FROM c
"""

AVG_DAY_MINUTES_BY_STATE_SQL = """
SELECT state, avg(CAST(total_day_minutes AS DOUBLE)) AS avg_day_minutes FROM prediction_store GROUP BY state
"""

TOP_STATES_BY_DAY_MINUTES_SQL = """
WITH a AS (SELECT state, avg(CAST(total_day_minutes AS DOUBLE)) AS avg_day_minutes
           FROM prediction_store GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY avg_day_minutes DESC NULLS LAST, state ASC NULLS FIRST) AS INTEGER) AS rank,
       state, avg_day_minutes
FROM a ORDER BY avg_day_minutes DESC NULLS LAST, state ASC NULLS FIRST LIMIT 10
"""

PREDICTION_TOTALS_SQL = """
SELECT (SELECT count(*) FROM prediction_store) + (SELECT count(*) FROM reservation_store) AS total_count,
       (SELECT count(*) FROM prediction_store WHERE churn_prediction = 'True') AS churn_true_count,
       (SELECT count(*) FROM prediction_store WHERE churn_prediction = 'False') AS churn_false_count
"""

PREDICTED_CHURNERS_SQL = """
SELECT doc_id, stream_id, batch_id, state, account_length, area_code, international_plan, voice_mail_plan,
       number_vmail_messages, total_day_minutes, total_day_calls, total_day_charge, total_eve_minutes,
       total_eve_calls, total_eve_charge, total_night_minutes, total_night_calls, total_night_charge,
       total_intl_minutes, total_intl_calls, total_intl_charge, customer_service_calls, probability
FROM prediction_store WHERE churn_prediction = 'True'
"""

USAGE_VS_PREDICTION_SQL = """
SELECT doc_id, CAST(total_day_minutes AS DOUBLE) AS total_day_minutes,
       CASE WHEN churn_prediction = 'True' THEN 1 ELSE 0 END AS churn_indicator
FROM prediction_store
"""

UNION_COLLECTIONS_SQL = """
WITH u AS (
  SELECT 'predictions' AS collection, * FROM prediction_store
  UNION ALL BY NAME
  SELECT 'reservations' AS collection, * FROM reservation_store
)
SELECT collection, doc_id, stream_id, batch_id, written_at, state, account_length, area_code,
       international_plan, voice_mail_plan, number_vmail_messages, total_day_minutes, total_day_calls,
       total_day_charge, total_eve_minutes, total_eve_calls, total_eve_charge, total_night_minutes,
       total_night_calls, total_night_charge, total_intl_minutes, total_intl_calls, total_intl_charge,
       customer_service_calls, churn_prediction, probability, reservation_id, subscriber_id, reserved_at,
       channel, status, note
FROM u
"""

STATE_RISK_OVERVIEW_SQL = """
WITH s AS (
  SELECT state, count(*) AS documents,
         count(*) FILTER (WHERE churn_prediction = 'True') AS churn_count,
         avg(CASE WHEN len(probability) >= 2 THEN probability[2] END) AS average_probability,
         avg(CAST(total_day_minutes AS DOUBLE)) AS avg_day_minutes
  FROM prediction_store GROUP BY state
)
SELECT state, documents, churn_count, average_probability, avg_day_minutes,
       CAST(rank() OVER (ORDER BY churn_count DESC) AS INTEGER) AS churn_rank
FROM s
"""

EXACT_MEDIAN_DAY_MINUTES_BY_STATE_SQL = """
SELECT state, count(total_day_minutes) AS "values",
       quantile_cont(CAST(total_day_minutes AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(total_day_minutes AS DOUBLE), 0.9) AS p90
FROM prediction_store GROUP BY state
"""

STORE_DAILY_VOLUME_SQL = """
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, churn_prediction, count(*) AS documents
FROM prediction_store GROUP BY ALL
"""

_COPY_KEY = """stream_id, batch_id, state, account_length, area_code, international_plan, voice_mail_plan,
       number_vmail_messages, total_day_minutes, total_day_calls, total_day_charge, total_eve_minutes,
       total_eve_calls, total_eve_charge, total_night_minutes, total_night_calls, total_night_charge,
       total_intl_minutes, total_intl_calls, total_intl_charge, customer_service_calls, churn_prediction,
       probability"""

DEDUPE_REDELIVERED_BATCHES_SQL = f"""
SELECT doc_id, stream_id, batch_id, written_at, state, account_length, area_code, international_plan,
       voice_mail_plan, number_vmail_messages, total_day_minutes, total_day_calls, total_day_charge,
       total_eve_minutes, total_eve_calls, total_eve_charge, total_night_minutes, total_night_calls,
       total_night_charge, total_intl_minutes, total_intl_calls, total_intl_charge, customer_service_calls,
       churn_prediction, probability
FROM prediction_store
QUALIFY row_number() OVER (PARTITION BY {_COPY_KEY} ORDER BY written_at, doc_id) = 1
"""

STORE_BATCH_AUDIT_SQL = f"""
WITH copies AS (
  SELECT {_COPY_KEY}, count(*) AS n, min(written_at) AS lo, max(written_at) AS hi
  FROM prediction_store GROUP BY {_COPY_KEY}
)
SELECT stream_id, batch_id, sum(n)::BIGINT AS documents, count(*) AS distinct_records,
       min(lo) AS first_written_at, max(hi) AS last_written_at, sum(n) > count(*) AS redelivered
FROM copies GROUP BY stream_id, batch_id
"""

INCREMENTAL_STATE_SUMMARY_SQL = f"""
WITH copies AS (
  SELECT {_COPY_KEY}, max(written_at) AS written_at FROM prediction_store GROUP BY {_COPY_KEY}
)
SELECT state, count(*) AS documents,
       count(*) FILTER (WHERE churn_prediction = 'True') AS churn_count,
       sum(CAST(total_day_minutes AS DOUBLE)) AS day_minutes_sum,
       count(total_day_minutes) AS day_minutes_n,
       max(written_at) AS last_batch_written_at
FROM copies GROUP BY state
"""

STORE_CONSISTENCY_CHECK_SQL = """
WITH p AS (
  SELECT doc_id, stream_id, batch_id, churn_prediction AS c, probability AS pr,
         probability[1] AS p0, probability[2] AS p1
  FROM prediction_store
), checked AS (
  SELECT doc_id, stream_id, batch_id,
    CASE
      WHEN c IS NULL OR c NOT IN ('True', 'False') THEN 'bad_class'
      WHEN pr IS NULL THEN 'no_probability'
      WHEN len(pr) <> 2 THEN 'short_probability'
      WHEN p0 IS NULL OR p1 IS NULL OR isnan(p0) OR isnan(p1) OR abs(p0 + p1 - 1) > 1e-9
           OR p0 < 0 OR p0 > 1 OR p1 < 0 OR p1 > 1 THEN 'bad_sum'
      WHEN (c = 'True' AND p1 < 0.5) OR (c = 'False' AND p1 > 0.5) THEN 'class_mismatch'
    END AS problem
  FROM p
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""

RESERVATION_COUNTS_BY_STATE_CHANNEL_SQL = """
SELECT CASE GROUPING(state, channel_n) WHEN 0 THEN 'state_channel' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, channel_n AS channel, count(*) AS reservations,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled
FROM (SELECT state, lower(trim(channel)) AS channel_n, status FROM reservation_store)
GROUP BY ROLLUP (state, channel_n)
"""

RESERVATIONS_BY_MONTH_STATUS_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', reserved_at)) AS DATE) AS month, status,
       count(*) AS reservations, count(DISTINCT subscriber_id) AS subscribers, count(note) AS with_note
FROM reservation_store GROUP BY ALL
"""

STATE_PREDICTION_BIAS_SQL = r"""
WITH p AS (
  SELECT state, count(*) AS documents,
         avg(CASE WHEN churn_prediction = 'True' THEN 1.0 ELSE 0.0 END) AS predicted_share
  FROM prediction_store WHERE churn_prediction IN ('True', 'False') GROUP BY state
), o AS (
  SELECT state, count(*) AS extract_rows,
         avg(CASE WHEN lbl = 'true' THEN 1.0 ELSE 0.0 END) AS observed_rate
  FROM (SELECT state, lower(regexp_replace(churn, '[^A-Za-z0-9_\s]', '', 'g')) AS lbl FROM subscriber_usage)
  WHERE lbl IN ('true', 'false') GROUP BY state
)
SELECT coalesce(p.state, o.state) AS state, coalesce(p.documents, 0) AS documents, p.predicted_share,
       coalesce(o.extract_rows, 0) AS extract_rows, o.observed_rate,
       p.predicted_share - o.observed_rate AS gap
FROM p FULL OUTER JOIN o ON p.state IS NOT DISTINCT FROM o.state
"""

SCORER_RUN_CHANGE_POINT_SQL = """
WITH documents AS (
  SELECT DISTINCT * EXCLUDE (doc_id, written_at) FROM prediction_store WHERE churn_prediction IN ('True', 'False')
),
batches AS (
  SELECT stream_id, batch_id, count(*) AS n, count(*) FILTER (WHERE churn_prediction = 'True') AS c FROM documents GROUP BY ALL
),
running AS (
  SELECT stream_id, batch_id, sum(n) OVER upto AS n_b, sum(c) OVER upto AS c_b, sum(n) OVER run AS n, sum(c) OVER run AS c
  FROM batches WINDOW run AS (PARTITION BY stream_id), upto AS (PARTITION BY stream_id ORDER BY batch_id)
),
best AS (
  SELECT *, abs(c_b * n - c * n_b) / n AS gap FROM running
  QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY abs(c_b * n - c * n_b) DESC, batch_id) = 1
),
strengths AS (SELECT *, CASE WHEN c > 0 AND c < n THEN gap / sqrt(c * (1 - c / n)) ELSE 0 END AS strength FROM best)
SELECT stream_id, n::BIGINT AS documents, batch_id AS last_batch, c_b / n_b AS share_before,
       CASE WHEN n > n_b THEN (c - c_b) / (n - n_b) END AS share_after, strength, strength > 1.358 AS changed
FROM strengths
"""
