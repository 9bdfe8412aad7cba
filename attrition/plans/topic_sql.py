"""SQL stating the expected result of the topic-health jobs, for DuckDB over the landed tables as views."""

DEDUPE_TOPIC_MESSAGES_SQL = """
SELECT * FROM usage_messages QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
"""

PAYLOAD_RETRIES_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM usage_messages WHERE value IS NOT NULL)
SELECT value, count(*) AS copies,
       first("partition" ORDER BY "timestamp", "partition", "offset") AS first_partition,
       first("offset" ORDER BY "timestamp", "partition", "offset") AS first_offset,
       max("timestamp") AS last_timestamp
FROM d GROUP BY value HAVING count(*) >= 2
"""

LATE_MESSAGE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM usage_messages),
p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d
)
SELECT "partition", "offset", "timestamp", prior_max,
       CAST(floor((epoch_us(prior_max) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
FROM p WHERE epoch_us(prior_max) - epoch_us("timestamp") > 3600000000
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset" FROM usage_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM d)
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - 1 - "offset" AS missing
FROM n WHERE nxt > "offset" + 1
"""

PARTITION_LAG_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM usage_messages)
SELECT "partition", max("offset") + 1 AS next_offset, count(*) AS messages,
       arg_max("timestamp", "offset") AS last_timestamp, max("timestamp") AS max_timestamp
FROM d GROUP BY "partition"
"""
