"""Why a subscriber is predicted to churn: the share of every feature in the model's margin."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition import schema as S


def path_contributions(nodes: DataFrame, trees: DataFrame, features: list[str] = S.FEATURES) -> Column:
    """Array with each slot's contribution to the margin of a row, in slot order.

    On a row's path through a tree, a step from a node to its child adds the
    change in the node's prediction, times the tree's weight, to the slot that
    the node splits on.  With the weighted predictions of the roots, the
    contributions add up to the margin.  The ensemble must have passed
    ``ensemble.load_ensemble``; only its nodes are read by the driver.
    """
    flat = (
        nodes.join(trees.select("treeID", "weights"), "treeID")
        .select(
            "treeID",
            F.col("nodeData.id").alias("id"),
            (F.col("weights") * F.col("nodeData.prediction")).alias("share"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("slot"),
            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        )
        .toPandas()
        .sort_values(["treeID", "id"], ignore_index=True)
    )
    place = {key: i for i, key in enumerate(zip(flat["treeID"], flat["id"]))}
    left = np.array([place.get(key, -1) for key in zip(flat["treeID"], flat["left"])])
    right = np.array([place.get(key, -1) for key in zip(flat["treeID"], flat["right"])])
    share, slot = flat["share"].to_numpy(), flat["slot"].to_numpy()
    threshold = flat["threshold"].to_numpy(float)
    roots = np.flatnonzero(flat["id"] == 0)

    @F.pandas_udf("array<double>")
    def explain(*columns: pd.Series) -> pd.Series:
        values = np.column_stack([c.to_numpy(float) for c in columns])
        sums = np.zeros(values.shape)
        for root in roots:
            rows, at = np.arange(len(values)), np.full(len(values), root)
            while len(rows := rows[inner := left[at] >= 0]):
                at = at[inner]
                below = np.where(values[rows, slot[at]] <= threshold[at], left[at], right[at])
                sums[rows, slot[at]] += share[below] - share[at]
                at = below
        return pd.Series(list(sums.round(12) + 0.0))

    return explain(*[F.col(c).cast("double") for c in features])


def explain_rows(rows: DataFrame, contributions: Column, features: list[str] = S.FEATURES) -> DataFrame:
    """One row per subscriber and slot, with the slot's value and its contribution."""
    slots = F.array(
        *[
            F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for i, c in enumerate(features)
        ]
    )
    explained = rows.select("subscriber_id", slots.alias("slots"), contributions.alias("contribution"))
    return explained.select("subscriber_id", F.inline(F.arrays_zip("slots", "contribution"))).select(
        "subscriber_id", "slots.*", "contribution"
    )
