"""SQL stating the expected result of the jobs that use the stored ensemble, for DuckDB over the landed tables.

Scoring is stated as a recursive walk: every row starts at node 0 of
every tree and steps to the left child when its slot value is <= the
node's threshold, until it reaches a leaf; the margin is the weighted sum
of the leaves reached, added in tree order.
"""

from attrition import schema as S
from attrition.plans.extract_sql import CLEAN_SUBSCRIBER_EXTRACT_SQL

_SLOTS = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in S.FEATURES) + "]"


def scored_sql(rows_sql: str) -> str:
    """CTEs ending in ``scored``: every row of ``rows_sql`` with margin and p1."""
    return f"""
WITH RECURSIVE
nodes AS (
  SELECT treeID AS tree, nodeData.id AS id, nodeData.prediction AS pred, nodeData.leftChild AS l,
         nodeData.rightChild AS r, nodeData.split.featureIndex AS f,
         nodeData.split.leftCategoriesOrThreshold[1] AS thr
  FROM model_nodes
),
trees AS (SELECT treeID AS tree, weights AS w FROM model_trees),
src AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({rows_sql})),
feat AS MATERIALIZED (SELECT rid, {_SLOTS} AS x FROM src),
walk AS (
  SELECT feat.rid, trees.tree, 0 AS node, feat.x FROM feat, trees
  UNION ALL
  SELECT walk.rid, walk.tree, CASE WHEN walk.x[nodes.f + 1] <= nodes.thr THEN nodes.l ELSE nodes.r END, walk.x
  FROM walk JOIN nodes ON nodes.tree = walk.tree AND nodes.id = walk.node
  WHERE nodes.l >= 0
),
margins AS (
  SELECT walk.rid, list_reduce(list(trees.w * nodes.pred ORDER BY walk.tree), lambda a, b: a + b) AS margin
  FROM walk JOIN nodes ON nodes.tree = walk.tree AND nodes.id = walk.node JOIN trees ON trees.tree = walk.tree
  WHERE nodes.l < 0
  GROUP BY walk.rid
),
scored AS (
  SELECT src.*, margins.margin, 1 / (1 + exp(-2 * margins.margin)) AS p1
  FROM src JOIN margins USING (rid)
)
"""


_EXTRACT = scored_sql(CLEAN_SUBSCRIBER_EXTRACT_SQL)

SCORE_SUBSCRIBER_EXTRACT_SQL = (
    _EXTRACT
    + """
SELECT subscriber_id, extract_date, state, churn AS label, margin, p1,
       CASE WHEN margin > 0 THEN 'True' ELSE 'False' END AS churn_prediction
FROM scored
"""
)

_LABELLED = (
    _EXTRACT
    + """, labelled AS (
  SELECT *, CASE churn WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS actual,
         CASE WHEN margin > 0 THEN 1 ELSE 0 END AS predicted
  FROM scored WHERE churn IN ('true', 'false')
)
"""
)

MODEL_CONFUSION_MATRIX_SQL = (
    _LABELLED
    + """
SELECT a.actual, p.predicted,
       (SELECT count(*) FROM labelled l WHERE l.actual = a.actual AND l.predicted = p.predicted) AS rows
FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
"""
)

MODEL_AUC_ON_EXTRACT_SQL = (
    _LABELLED
    + """
SELECT count(*) FILTER (WHERE actual = 1) AS positives,
       count(*) FILTER (WHERE actual = 0) AS negatives,
       (SELECT avg(CASE WHEN a.p1 > b.p1 THEN 1.0 WHEN a.p1 = b.p1 THEN 0.5 ELSE 0.0 END)
        FROM labelled a, labelled b WHERE a.actual = 1 AND b.actual = 0) AS auc,
       avg(CASE WHEN actual = 1 THEN -ln(p1) ELSE -ln(1 - p1) END) AS log_loss
FROM labelled
"""
)

THRESHOLD_SWEEP_SQL = (
    _LABELLED
    + """, t AS (SELECT CAST(i AS DOUBLE) / 10 AS threshold FROM range(1, 10) r(i))
SELECT t.threshold,
       count(l.p1) AS flagged,
       count(l.p1) FILTER (WHERE l.actual = 1) AS true_positives,
       CASE WHEN count(l.p1) > 0 THEN (count(l.p1) FILTER (WHERE l.actual = 1)) / count(l.p1) END AS precision,
       (count(l.p1) FILTER (WHERE l.actual = 1)) / nullif((SELECT count(*) FROM labelled WHERE actual = 1), 0) AS recall
FROM t LEFT JOIN labelled l ON l.p1 >= t.threshold
GROUP BY t.threshold
"""
)

_BAND = " + ".join(f"CASE WHEN p1 >= CAST({k} AS DOUBLE) / 10 THEN 1 ELSE 0 END" for k in range(1, 10))

CALIBRATION_BY_DECILE_SQL = (
    _LABELLED
    + f"""
SELECT CAST({_BAND} AS INTEGER) AS band, count(*) AS rows, avg(p1) AS mean_p1,
       avg(CAST(actual AS DOUBLE)) AS observed_rate
FROM labelled GROUP BY 1
"""
)

_RISK = """count(*) AS rows, avg(p1) AS mean_p1,
       avg(CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END) AS predicted_share,
       avg(CASE churn WHEN 'true' THEN 1.0 WHEN 'false' THEN 0.0 END) AS observed_rate"""

RISK_BY_STATE_FROM_EXTRACT_SQL = _EXTRACT + f"SELECT state, {_RISK} FROM scored GROUP BY state"

SCORE_DRIFT_BY_MONTH_SQL = _EXTRACT + f"SELECT extract_date, {_RISK} FROM scored GROUP BY extract_date"

_CURRENT = (
    _EXTRACT
    + """, cur AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY extract_date DESC, p1 DESC) = 1
)
"""
)

TOP_RISK_SUBSCRIBERS_BY_STATE_SQL = (
    _CURRENT
    + """
SELECT state, CAST(rk AS INTEGER) AS rank, subscriber_id, extract_date, p1 FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY p1 DESC, subscriber_id ASC) AS rk FROM cur
) WHERE rk <= 5
"""
)

RESERVATIONS_OF_AT_RISK_SUBSCRIBERS_SQL = (
    _CURRENT
    + """
SELECT r.reservation_id, r.subscriber_id, r.reserved_at, r.channel, r.status, c.extract_date, c.p1
FROM reservation_store r JOIN cur c ON r.subscriber_id = c.subscriber_id
WHERE c.margin > 0
"""
)

AT_RISK_WITHOUT_RESERVATION_SQL = (
    _CURRENT
    + """
SELECT subscriber_id, state, extract_date, p1 FROM cur
WHERE margin > 0
  AND NOT EXISTS (SELECT 1 FROM reservation_store r WHERE r.subscriber_id = cur.subscriber_id)
"""
)

_STORE_ROWS = "SELECT * FROM prediction_store"

RESCORE_STORE_AGREEMENT_SQL = (
    scored_sql(_STORE_ROWS)
    + """, ok AS (
  SELECT rid FROM src WHERE """
    + " AND ".join(
        f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in S.FLOAT_COLUMNS else "") for c in S.FEATURES
    )
    + """
), judged AS (
  SELECT src.stream_id, ok.rid IS NOT NULL AS rescorable,
         ok.rid IS NOT NULL AND src.churn_prediction = CASE WHEN scored.margin > 0 THEN 'True' ELSE 'False' END AS agrees,
         CASE WHEN ok.rid IS NOT NULL AND len(src.probability) = 2 THEN abs(src.probability[2] - scored.p1) END AS diff
  FROM src LEFT JOIN ok USING (rid) LEFT JOIN scored USING (rid)
)
SELECT stream_id, count(*) AS documents, count(*) FILTER (WHERE rescorable) AS rescored,
       count(*) FILTER (WHERE agrees) AS agree,
       count(*) FILTER (WHERE rescorable) - count(*) FILTER (WHERE agrees) AS disagree,
       avg(diff) AS mean_abs_diff
FROM judged GROUP BY stream_id
"""
)

FEATURE_IMPORTANCE_SQL = (
    """
WITH g AS (
  SELECT nodeData.split.featureIndex AS slot, sum(nodeData.gain * nodeData.impurityStats[1]) AS gain
  FROM model_nodes WHERE nodeData.leftChild >= 0 GROUP BY 1
), s AS (
  SELECT * FROM (VALUES """
    + ", ".join(f"({i}, '{c}')" for i, c in enumerate(S.FEATURES))
    + """) v(slot, feature)
)
SELECT CAST(s.slot AS INTEGER) AS slot, s.feature,
       CASE WHEN sum(coalesce(g.gain, 0)) OVER () = 0 THEN 0.0
            ELSE coalesce(g.gain, 0) / sum(coalesce(g.gain, 0)) OVER () END AS importance
FROM s LEFT JOIN g USING (slot)
"""
)

MODEL_TREE_SUMMARY_SQL = """
WITH RECURSIVE
n AS (
  SELECT treeID AS tree, nodeData.id AS id, nodeData.leftChild AS l, nodeData.rightChild AS r,
         nodeData.split.featureIndex AS f, len(nodeData.split.leftCategoriesOrThreshold) AS nt
  FROM model_nodes
),
walk AS (
  SELECT tree, id, 0 AS depth FROM n WHERE id = 0
  UNION ALL
  SELECT c.tree, c.id, walk.depth + 1 FROM walk JOIN n p ON p.tree = walk.tree AND p.id = walk.id
  JOIN n c ON c.tree = p.tree AND (c.id = p.l OR c.id = p.r) WHERE p.l >= 0 AND walk.depth < 64
),
depths AS (
  SELECT walk.tree, max(walk.depth) AS depth FROM walk JOIN n ON n.tree = walk.tree AND n.id = walk.id
  WHERE n.l < 0 GROUP BY walk.tree
),
children AS (
  SELECT tree, l AS child FROM n WHERE l >= 0 UNION ALL SELECT tree, r FROM n WHERE l >= 0
),
parent_counts AS (SELECT tree, child, count(*) AS parents FROM children GROUP BY ALL),
checks AS (
  SELECT n.tree,
    count(*) AS num_nodes,
    count(*) FILTER (WHERE n.l < 0) AS num_leaves,
    max(n.f) FILTER (WHERE n.l >= 0) AS max_feature,
    count(DISTINCT n.id) = count(*)
      AND bool_or(n.id = 0)
      AND bool_and(CASE WHEN n.l < 0 THEN n.l = -1 AND n.r = -1
                        ELSE n.f BETWEEN 0 AND 17 AND n.nt = 1 END)
      AND bool_and(CASE WHEN n.id = 0 THEN coalesce(pc.parents, 0) = 0 ELSE coalesce(pc.parents, 0) = 1 END)
      AS nodes_ok
  FROM n LEFT JOIN parent_counts pc ON pc.tree = n.tree AND pc.child = n.id
  GROUP BY n.tree
),
dangling AS (
  SELECT DISTINCT c.tree FROM children c LEFT JOIN n ON n.tree = c.tree AND n.id = c.child WHERE n.id IS NULL
)
SELECT t.treeID, t.weights AS weight, coalesce(c.num_nodes, 0) AS num_nodes, coalesce(c.num_leaves, 0) AS num_leaves,
       CAST(coalesce(d.depth, 0) AS INTEGER) AS depth, CAST(c.max_feature AS INTEGER) AS max_feature,
       coalesce(c.nodes_ok AND NOT EXISTS (SELECT 1 FROM dangling x WHERE x.tree = t.treeID), false) AS well_formed
FROM model_trees t LEFT JOIN checks c ON c.tree = t.treeID LEFT JOIN depths d ON d.tree = t.treeID
"""

CUMULATIVE_GAINS_BY_BAND_SQL = (
    _LABELLED
    + f"""
, b AS (
  SELECT CAST({_BAND} AS INTEGER) AS band, count(*) AS rows, count(*) FILTER (WHERE actual = 1) AS churners
  FROM labelled GROUP BY 1
)
SELECT band, rows, churners,
       sum(rows) OVER (ORDER BY band DESC) / sum(rows) OVER () AS cumulative_share_of_rows,
       sum(churners) OVER (ORDER BY band DESC) / sum(churners) OVER () AS cumulative_share_of_churners,
       (sum(churners) OVER (ORDER BY band DESC) / sum(churners) OVER ())
         / (sum(rows) OVER (ORDER BY band DESC) / sum(rows) OVER ()) AS lift
FROM b
"""
)
