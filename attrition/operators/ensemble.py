"""The stored boosted-tree ensemble: load, validate and score.

The ensemble is stored one row per tree node, in the layout MLlib writes
for tree models.  Its structure is checked first; then the node table is
written as a saved MLlib model and loaded, so that MLlib scores tables and
streams alike, without Python on the rows and without a shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition import schema as S
from attrition.sources import workspace

class ModelMismatch(ValueError):
    """The stored ensemble does not fit the 18-slot feature layout."""


@dataclass(frozen=True)
class Node:
    prediction: float
    feature: int
    threshold: float
    left: int
    right: int

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


@dataclass(frozen=True)
class Ensemble:
    """A checked ensemble, loaded as an MLlib model."""

    model: GBTClassificationModel
    num_features: int


def load_ensemble(nodes: DataFrame, trees: DataFrame, num_features: int = S.NUM_FEATURES) -> Ensemble:
    """Read and check the stored ensemble.

    Raises ``ModelMismatch`` before any scoring job runs when the recorded
    feature count differs from ``num_features``, when a split uses a slot
    outside the layout, or when a tree's node structure is broken.
    """
    node_rows = nodes.select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thresholds"),
    ).collect()
    tree_rows = trees.select("treeID", "metadata", "weights").orderBy("treeID").collect()

    by_tree: dict[int, dict[int, Node]] = {}
    for r in node_rows:
        thresholds = r["thresholds"] or []
        if r["left"] >= 0:
            if len(thresholds) != 1:
                raise ModelMismatch(f"tree {r['treeID']} node {r['id']}: expected one threshold")
            if not 0 <= r["feature"] < num_features:
                raise ModelMismatch(
                    f"tree {r['treeID']} node {r['id']} splits on slot {r['feature']}, "
                    f"outside the {num_features}-slot layout"
                )
        tree = by_tree.setdefault(r["treeID"], {})
        if r["id"] in tree:
            raise ModelMismatch(f"tree {r['treeID']} defines node {r['id']} more than once")
        tree[r["id"]] = Node(
            prediction=float(r["prediction"]),
            feature=int(r["feature"]) if r["feature"] is not None else -1,
            threshold=float(thresholds[0]) if thresholds else 0.0,
            left=int(r["left"]),
            right=int(r["right"]),
        )

    weights: dict[int, float] = {}
    for r in tree_rows:
        meta = json.loads(r["metadata"]) if r["metadata"] else {}
        recorded = meta.get("numFeatures")
        if recorded is not None and int(recorded) != num_features:
            raise ModelMismatch(f"model records {recorded} features, the layout has {num_features}")
        tree = by_tree.get(r["treeID"], {})
        if 0 not in tree:
            raise ModelMismatch(f"tree {r['treeID']} has no root node")
        _check_reachable(r["treeID"], tree)
        weights[int(r["treeID"])] = float(r["weights"])
    if not weights:
        raise ModelMismatch("the stored ensemble has no trees")
    if set(by_tree) - set(weights):
        raise ModelMismatch(f"nodes of trees {sorted(set(by_tree) - set(weights))} have no tree weight")
    return Ensemble(_as_saved_model(nodes, weights, num_features), num_features)


def _as_saved_model(nodes: DataFrame, weights: dict[int, float], num_features: int) -> GBTClassificationModel:
    """Write checked nodes and weights in the layout of a saved MLlib model, and load it."""
    spark = nodes.sparkSession
    path = workspace.fresh_dir(spark, "ensemble")

    def described(kind: str, uid: str, **more: int) -> str:
        base = {"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid}
        return json.dumps({**base, "paramMap": {}, "defaultParamMap": {"impurity": "variance"}, **more})

    whole = described("classification.GBTClassificationModel", "ensemble", numFeatures=num_features, numTrees=len(weights))
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    # The loader numbers the trees from 0.
    place = {tree: i for i, tree in enumerate(sorted(weights))}
    trees = [(i, described("regression.DecisionTreeRegressionModel", f"tree{i}"), weights[t]) for t, i in place.items()]
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    numbers = F.create_map(*(F.lit(x) for pair in place.items() for x in pair))
    nodes.select(F.element_at(numbers, F.col("treeID")).alias("treeID"), "nodeData").write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)


def _check_reachable(tree_id: int, tree: dict[int, Node]) -> None:
    stack, seen = [0], set()
    while stack:
        nid = stack.pop()
        if nid in seen:
            raise ModelMismatch(f"tree {tree_id}: node {nid} is reached twice")
        if nid not in tree:
            raise ModelMismatch(f"tree {tree_id}: child {nid} does not exist")
        seen.add(nid)
        node = tree[nid]
        if not node.is_leaf:
            stack.extend([node.left, node.right])


def score(df: DataFrame, ensemble: Ensemble, features: list[str] = S.FEATURES) -> DataFrame:
    """Add ``margin``, ``p1`` (churn probability) and ``predicted`` (1 when margin > 0)."""
    if len(features) != ensemble.num_features:
        raise ModelMismatch(f"{len(features)} feature columns for a {ensemble.num_features}-feature model")
    # A missing value becomes NaN, which is below no threshold.
    slots = VectorAssembler(inputCols=features, outputCol="_slots", handleInvalid="keep")
    model = ensemble.model.copy().setFeaturesCol("_slots").setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("")
    return (
        model.transform(slots.transform(df))
        .withColumn("margin", F.get(vector_to_array("_raw"), 1))
        .drop("_slots", "_raw")
        .withColumn("p1", F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.col("margin"))))
        .withColumn("predicted", F.when(F.col("margin") > 0, F.lit(1)).otherwise(F.lit(0)))
    )


def label_prediction(scored: DataFrame) -> DataFrame:
    """Stored form of a score: class text and the two-class probability array."""
    return scored.withColumns(
        {
            "churn_prediction": F.when(F.col("margin") > 0, F.lit("True")).otherwise(F.lit("False")),
            "probability": F.array(F.lit(1.0) - F.col("p1"), F.col("p1")),
        }
    )


def prediction_record(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The stored form of a scored row: the 19 inputs, class text and probability array.

    The true label and the scorer's working columns are dropped; ``keep``
    columns (keys, topic positions) ride along in front.
    """
    labelled = label_prediction(scored)
    return labelled.select(*keep, *S.STORED_INPUTS, "churn_prediction", "probability")


# ------------------------------------------------------------ model reports

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("treeID", T.IntegerType()),
        T.StructField("num_nodes", T.LongType()),
        T.StructField("num_leaves", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("max_feature", T.IntegerType()),
        T.StructField("well_formed", T.BooleanType()),
    ]
)


def _tree_summarizer(num_features: int):
    """Per-tree structure check, built as a closure so it ships to workers by value."""

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["treeID"].iloc[0])
        rows = [
            (int(i), int(l), int(r), int(f) if f == f else -1, int(nt))
            for i, l, r, f, nt in zip(pdf["id"], pdf["left"], pdf["right"], pdf["feature"], pdf["n_thresholds"])
        ]
        ids = [row[0] for row in rows]
        by_id: dict[int, list[tuple[int, int, int, int, int]]] = {}
        for row in rows:
            by_id.setdefault(row[0], []).append(row)
        ok = len(set(ids)) == len(ids) and 0 in by_id
        parents: dict[int, int] = {}
        for i, l, r, f, nt in rows:
            if l < 0:
                ok = ok and l == -1 and r == -1
                continue
            ok = ok and nt == 1 and 0 <= f < num_features
            for child in (l, r):
                ok = ok and child in by_id
                parents[child] = parents.get(child, 0) + 1
        ok = ok and all(parents.get(i, 0) == (0 if i == 0 else 1) for i in by_id)
        # Longest path from the root to a leaf, following every definition of a node id.  A path
        # with more steps than there are nodes has come round a cycle.
        depth, frontier, level = 0, ({0} if 0 in by_id else set()), 0
        while frontier and level < len(by_id):
            below = set()
            for i in frontier:
                for _, l, r, _, _ in by_id.get(i, []):
                    if l < 0:
                        depth = max(depth, level)
                    else:
                        below.update((l, r))
            frontier, level = below, level + 1
        used = [f for _, l, _, f, _ in rows if l >= 0]
        return pd.DataFrame(
            {
                "treeID": [tree_id],
                "num_nodes": [len(rows)],
                "num_leaves": [sum(1 for row in rows if row[1] < 0)],
                "depth": [depth],
                "max_feature": [max(used) if used else None],
                "well_formed": [bool(ok)],
            }
        )

    return summarize


def tree_summary(nodes: DataFrame, trees: DataFrame, num_features: int = S.NUM_FEATURES) -> DataFrame:
    """One row per tree: weight, node and leaf counts, depth, largest slot used, well-formedness.

    The per-tree graph walk runs as a grouped pandas function, one group
    per tree, so no tree is ever larger than one task's batch.
    """
    flat = nodes.select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.coalesce(F.size("nodeData.split.leftCategoriesOrThreshold"), F.lit(0)).alias("n_thresholds"),
    )
    per_tree = flat.groupBy("treeID").applyInPandas(_tree_summarizer(num_features), schema=_SUMMARY_SCHEMA)
    out = trees.select("treeID", F.col("weights").alias("weight")).join(per_tree, "treeID", "left")
    return out.select(
        "treeID",
        "weight",
        F.coalesce("num_nodes", F.lit(0)).cast("long").alias("num_nodes"),
        F.coalesce("num_leaves", F.lit(0)).cast("long").alias("num_leaves"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        F.col("max_feature").cast("int").alias("max_feature"),
        F.coalesce("well_formed", F.lit(False)).alias("well_formed"),
    )


def feature_importance(nodes: DataFrame, features: list[str] = S.FEATURES) -> DataFrame:
    """Share of total split gain (gain x node row count) per feature slot, over all trees."""
    spark = nodes.sparkSession
    gains = (
        nodes.where(F.col("nodeData.leftChild") >= 0)
        .groupBy(F.col("nodeData.split.featureIndex").alias("slot"))
        .agg(F.sum(F.col("nodeData.gain") * F.get(F.col("nodeData.impurityStats"), 0)).alias("gain"))
    )
    slots = spark.createDataFrame(list(enumerate(features)), "slot int, feature string")
    joined = slots.join(gains, "slot", "left").withColumn("gain", F.coalesce("gain", F.lit(0.0)))
    # The slot table has one row per feature slot, so this window holds 18 rows.
    total = F.sum("gain").over(Window.partitionBy())
    return joined.select(
        "slot",
        "feature",
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("gain") / total).alias("importance"),
    )
