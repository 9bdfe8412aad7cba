"""SQL stating the expected result of the extract reports, for DuckDB over the landed tables as views."""

from attrition import schema as S

# Normalised label: keep ASCII letters, digits, underscore and whitespace, then lower-case.
LABEL = r"lower(regexp_replace(churn, '[^A-Za-z0-9_\s]', '', 'g'))"

_LABELLED = f"""
SELECT *, {LABEL} AS lbl FROM subscriber_usage WHERE {LABEL} IN ('true', 'false')
"""

CHURN_RATE_BY_STATE_SQL = f"""
SELECT state, count(*) AS rows, count(*) FILTER (WHERE lbl = 'true') AS churners,
       count(*) FILTER (WHERE lbl = 'true') / count(*) AS churn_rate
FROM ({_LABELLED}) GROUP BY state
"""

CHURN_RATE_BY_SERVICE_CALLS_SQL = f"""
SELECT customer_service_calls, count(*) AS rows, count(*) FILTER (WHERE lbl = 'true') AS churners,
       count(*) FILTER (WHERE lbl = 'true') / count(*) AS churn_rate
FROM ({_LABELLED}) GROUP BY customer_service_calls
"""

CHURN_RATE_BY_PLANS_SQL = f"""
SELECT CASE GROUPING(intl_flag, vmail_flag) WHEN 0 THEN 'both' WHEN 1 THEN 'intl' WHEN 2 THEN 'vmail'
            ELSE 'all' END AS grouping,
       intl_flag, vmail_flag, count(*) AS rows, count(*) FILTER (WHERE lbl = 'true') AS churners,
       count(*) FILTER (WHERE lbl = 'true') / count(*) AS churn_rate
FROM (SELECT CAST(CASE WHEN international_plan = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS intl_flag,
             CAST(CASE WHEN voice_mail_plan = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS vmail_flag, lbl
      FROM ({_LABELLED}))
GROUP BY CUBE (intl_flag, vmail_flag)
"""


def _mean(c: str) -> str:
    if c in S.FLOAT_COLUMNS:
        return f"avg(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END)"
    return f"avg(CAST({c} AS DOUBLE))"


_USAGE = [
    ("day_minutes", "total_day_minutes"), ("day_calls", "total_day_calls"), ("day_charge", "total_day_charge"),
    ("eve_minutes", "total_eve_minutes"), ("eve_calls", "total_eve_calls"), ("eve_charge", "total_eve_charge"),
    ("night_minutes", "total_night_minutes"), ("night_calls", "total_night_calls"),
    ("night_charge", "total_night_charge"), ("intl_minutes", "total_intl_minutes"),
    ("intl_calls", "total_intl_calls"), ("intl_charge", "total_intl_charge"),
]

USAGE_PROFILE_BY_STATE_SQL = (
    "SELECT state, count(*) AS rows, "
    + ", ".join(f"{_mean(c)} AS {name}" for name, c in _USAGE)
    + " FROM subscriber_usage GROUP BY state"
)

NORMALIZE_CHURN_LABEL_SQL = f"""
SELECT churn AS raw, {LABEL} AS clean,
       CAST(CASE {LABEL} WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS INTEGER) AS label_class,
       count(*) AS rows
FROM subscriber_usage GROUP BY churn
"""

_IC = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"

ENCODE_PLAN_FLAGS_SQL = f"""
SELECT international_plan, voice_mail_plan,
       CAST(CASE WHEN international_plan = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS intl_flag,
       CAST(CASE WHEN voice_mail_plan = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS vmail_flag,
       CAST(CASE WHEN {_IC.format(c='international_plan')} = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS intl_flag_ic,
       CAST(CASE WHEN {_IC.format(c='voice_mail_plan')} = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS vmail_flag_ic,
       count(*) AS rows
FROM subscriber_usage GROUP BY international_plan, voice_mail_plan
"""


def _complete(columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(f"{c} IS NOT NULL")
        if c in S.FLOAT_COLUMNS:
            parts.append(f"NOT isnan({c})")
    return " AND ".join(parts)


_CLEAN_SELECT = ", ".join(
    [
        "subscriber_id",
        "extract_date",
        "state",
        *[
            (
                f"CAST(CASE WHEN {c} = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS {c}"
                if c in S.PLAN_COLUMNS
                else (f"{LABEL} AS churn" if c == "churn" else c)
            )
            for c in S.RECORD_COLUMNS[1:]
        ],
    ]
)

CLEAN_SUBSCRIBER_EXTRACT_SQL = f"""
SELECT * FROM (SELECT {_CLEAN_SELECT} FROM subscriber_usage)
WHERE {_complete(S.RECORD_COLUMNS)}
"""

ASSEMBLE_FEATURE_VECTORS_SQL = (
    "SELECT subscriber_id, extract_date, s.slot, s.value FROM ("
    + "SELECT subscriber_id, extract_date, unnest(["
    + ", ".join(f"{{'slot': {i}, 'value': CAST({c} AS DOUBLE)}}" for i, c in enumerate(S.FEATURES))
    + f"]) AS s FROM ({CLEAN_SUBSCRIBER_EXTRACT_SQL}))"
)

FEATURE_MEANS_BY_LABEL_SQL = (
    "WITH c AS (SELECT *, CASE churn WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS label "
    + f"FROM ({CLEAN_SUBSCRIBER_EXTRACT_SQL}) WHERE churn IN ('true', 'false')) "
    + " UNION ALL ".join(
        f"SELECT {i} AS slot, '{c}' AS feature, CAST(label AS INTEGER) AS label, count(*) AS rows, "
        f"avg(CAST({c} AS DOUBLE)) AS mean FROM c GROUP BY label"
        for i, c in enumerate(S.FEATURES)
    )
)

EXTRACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS total_rows, count(*) - count({f.name}) AS null_count, "
    + (f"count(*) FILTER (WHERE isnan({f.name}))" if f.name in S.FLOAT_COLUMNS else "CAST(0 AS BIGINT)")
    + f" AS nan_count, count(DISTINCT {f.name}) AS distinct_count FROM subscriber_usage"
    for f in S.EXTRACT_SCHEMA.fields
)

# Rows tied on day minutes are ordered by every other field, greatest first, nulls lowest.
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in S.RECORD_COLUMNS)

_BEST_PER_MONTH = f"""
SELECT * FROM subscriber_usage
QUALIFY row_number() OVER (
  PARTITION BY subscriber_id, extract_date
  ORDER BY (total_day_minutes IS NOT NULL AND NOT isnan(total_day_minutes)) DESC,
           CASE WHEN NOT isnan(total_day_minutes) THEN total_day_minutes END DESC NULLS LAST,
           {_TIE_BREAK}
) = 1
"""

SUBSCRIBER_MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({_BEST_PER_MONTH}),
p AS (
  SELECT subscriber_id, extract_date,
         lag(extract_date) OVER w AS prev_extract_date,
         CASE WHEN NOT isnan(total_day_minutes) THEN CAST(total_day_minutes AS DOUBLE) END AS mm,
         lag(CASE WHEN NOT isnan(total_day_minutes) THEN CAST(total_day_minutes AS DOUBLE) END) OVER w AS prev_mm,
         customer_service_calls AS c, lag(customer_service_calls) OVER w AS prev_c
  FROM m WINDOW w AS (PARTITION BY subscriber_id ORDER BY extract_date)
)
SELECT subscriber_id, extract_date, prev_extract_date, mm - prev_mm AS day_minutes_change,
       CAST(c - prev_c AS INTEGER) AS service_calls_change
FROM p
"""

LATEST_SUBSCRIBER_SNAPSHOT_SQL = f"""
WITH m AS ({_BEST_PER_MONTH})
SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY extract_date DESC) = 1
"""

CHURN_SURVIVAL_BY_PLAN_SQL = f"""
WITH labelled AS (
  SELECT subscriber_id, date_trunc('month', extract_date) AS month, lbl = 'true' AS churned,
         coalesce(international_plan = 'yes', false)::INT AS intl, coalesce(voice_mail_plan = 'yes', false)::INT AS vmail
  FROM ({_LABELLED})
),
seen AS (
  SELECT subscriber_id, min(month) AS first_month, min(month) FILTER (WHERE churned) AS churn_month, max(month) AS last_month
  FROM labelled GROUP BY subscriber_id
),
subscribers AS (
  SELECT subscriber_id, max(intl) AS intl, max(vmail) AS vmail, any_value(churn_month) IS NOT NULL AS churned,
         datediff('month', any_value(first_month), coalesce(any_value(churn_month), any_value(last_month))) AS months
  FROM seen JOIN labelled USING (subscriber_id) WHERE month = first_month GROUP BY subscriber_id
),
counts AS (
  SELECT a.intl, a.vmail, a.months, a.churned,
         (SELECT count(*) FROM subscribers b WHERE b.intl = a.intl AND b.vmail = a.vmail AND b.months >= a.months) AS at_risk
  FROM (SELECT intl, vmail, months, count(*) FILTER (WHERE churned) AS churned FROM subscribers GROUP BY ALL) a
)
SELECT a.intl AS international_plan, a.vmail AS voice_mail_plan, a.months::INT AS months, a.at_risk, a.churned,
       product(1 - b.churned / b.at_risk) AS surviving
FROM counts a JOIN counts b ON a.intl = b.intl AND a.vmail = b.vmail AND b.months <= a.months
GROUP BY a.intl, a.vmail, a.months, a.at_risk, a.churned
"""

CHARGES_OFF_TARIFF_SQL = (
    "WITH rows AS ("
    + " UNION ALL ".join(
        f"SELECT subscriber_id, extract_date, '{s}' AS service, total_{s}_minutes::DOUBLE AS minutes, total_{s}_charge::DOUBLE AS charge "
        f"FROM subscriber_usage WHERE isfinite(total_{s}_minutes) AND isfinite(total_{s}_charge)"
        for s in ("day", "eve", "night", "intl")
    )
    + """), rates AS (
  SELECT service, round(quantile_cont(charge / minutes, 0.5), 3) AS rate FROM rows WHERE minutes > 0 GROUP BY service
)
SELECT subscriber_id, extract_date, service, minutes, charge, rate, rate * minutes AS expected
FROM rows JOIN rates USING (service) WHERE abs(charge - rate * minutes) > 0.01
"""
)
