"""Exact largest inner products by norm buckets.

Vectors are put in order of their length and cut into buckets.  A query's best
scores in the longest bucket set a floor; no product in a bucket can exceed
query length times bucket length, so buckets below the floor are never
visited.  In the others, the floor divided by that limit is the least cosine a
candidate needs.  If it is high, candidates must lie close to the query in
every coordinate, and a few coordinates are compared first; if it is low, only
vectors that are too short are left out.  The rest is multiplied exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.tables import materialize
from attrition.llm.vectors import blocks, one_per_id, unpack

BUCKET, QUERIES = 4096, 1024
_TILE_BYTES = 1 << 26
_COORDINATES = 3
_HIGH_COSINE = 0.8
_SLACK = 1 + 1e-9


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1))


def _products(candidates: np.ndarray, queries: np.ndarray, limit: float) -> np.ndarray:
    """Exact integer products; floats hold them exactly up to 2**53."""
    if limit < 2**52:
        return (candidates.astype(np.float64) @ queries.astype(np.float64).T).astype(np.int64)
    return candidates @ queries.T


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids, ties to the smaller id, without the query's own row."""
    other = ids != own
    scores, ids = scores[other], ids[other]
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_bucket(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """(query, vector, score) of each query's ``k`` best in a bucket that may reach its floor."""
    lengths, query_lengths = _lengths(vectors), _lengths(queries)
    longest = lengths.max()
    limits = query_lengths * longest
    asking = np.flatnonzero(limits * _SLACK >= floors)
    cosines = np.where(limits[asking] > 0, floors[asking] / np.maximum(limits[asking], 1e-300), -1)
    close, broad = asking[cosines >= _HIGH_COSINE], asking[cosines < _HIGH_COSINE]
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(broad), 64):
        some = broad[at : at + 64]
        least = np.min(floors[some] / np.maximum(query_lengths[some], 1e-300))
        long = order[: np.searchsorted(-lengths[order], -least / _SLACK, side="right")] if least > 0 else order
        scores = _products(vectors[long], queries[some], limits.max())
        for i, q in enumerate(some):
            for score, found in zip(*_best(scores[:, i], ids[long], query_ids[q], k)):
                yield int(query_ids[q]), int(found), int(score)
    units = vectors / np.maximum(lengths, 1e-300)[:, None] if len(close) else None
    for q in close:
        unit = queries[q] / query_lengths[q]
        # |a - b|^2 = 2 - 2 cos(a, b) for unit vectors, and no coordinate differs by more than |a - b|.
        apart = np.sqrt(max(0.0, 2 - 2 * floors[q] / limits[q])) + 1e-6
        left = np.arange(len(ids))
        for c in np.argsort(-np.abs(unit))[:_COORDINATES]:
            left = left[np.abs(units[left, c] - unit[c]) <= apart]
        scores = _products(vectors[left], queries[q][None], limits[q])[:, 0]
        for score, found in zip(*_best(scores, ids[left], query_ids[q], k)):
            yield int(query_ids[q]), int(found), int(score)


def _search_tile(asked: pd.DataFrame, buckets: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of each query's ``k`` best in all ``buckets``, longest first."""
    held = [unpack(r.ids, r.matrix, "<i8") for r in buckets.sort_values("bucket").itertuples(index=False)]
    out = []
    for r in asked.itertuples(index=False):
        query_ids, queries = unpack(r.ids, r.matrix, "<i8")
        floors = np.frombuffer(r.floors, np.float64).copy()
        best: dict[int, list[tuple[int, int]]] = {q: [] for q in query_ids.tolist()}
        for ids, vectors in held:
            for q, found, score in search_bucket(ids, vectors, query_ids, queries, floors, k):
                best[q].append((-score, found))
            for place, (q, found) in enumerate(best.items()):
                if len(found) >= k:
                    best[q] = sorted(found)[:k]
                    floors[place] = max(floors[place], -best[q][-1][0])
        out += [(q, i, -s) for q, found in best.items() for s, i in found]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; a component x counts as
    floor(scale * x), and products must fit 64 bits.  ``is_query`` marks queries
    by ``vec_id``.  Null ids, null vectors and those of an unusual number of
    components or with null or non-finite ones take no part; a repeated id counts once, with its smallest vector.
    Returns ``query_id``, ``rank`` (from 1, ties to the smaller ``vec_id``),
    ``vec_id`` and ``score``.
    """
    named = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("v"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = materialize(one_per_id(named).select("id", F.transform("v", lambda x: F.floor(x.cast("double") * scale)).alias("v")), "whole-vectors")
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count = rows.count()
    by_length = rows.withColumn("norm", length).repartitionByRange(max(1, -(-count // BUCKET)), F.desc("norm"), "id")
    buckets = materialize(
        blocks(by_length.sortWithinPartitions(F.desc("norm"), "id"), BUCKET, "<i8").withColumn(
            "bucket", F.monotonically_increasing_id()
        ),
        "buckets",
    )
    marks = named.where("query").select("id").distinct()
    asked = blocks(rows.join(marks, "id", "left_semi"), QUERIES, "<i8")

    top = buckets.orderBy(F.desc("length"), "bucket").limit(1).collect()  # one bucket, of at most BUCKET vectors
    if not top:
        return _ranked(rows.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.col("id").alias("score")), k)
    spark = vectors.sparkSession
    first = spark.sparkContext.broadcast((bytes(top[0]["ids"]), bytes(top[0]["matrix"])))

    @F.pandas_udf("binary")
    def floor(ids: pd.Series, matrices: pd.Series) -> pd.Series:
        names, longest = unpack(*first.value, "<i8")
        out = []
        for i, m in zip(ids, matrices):
            query_ids, queries = unpack(i, m, "<i8")
            floors = np.full(len(query_ids), -np.inf)
            scores: dict[int, list[int]] = {}
            for q, _, s in search_bucket(names, longest, query_ids, queries, floors, k):
                scores.setdefault(q, []).append(s)
            out.append(np.array([min(scores[q]) if len(scores.get(q, ())) == k else -np.inf for q in query_ids.tolist()]).tobytes())
        return pd.Series(out)

    asked = materialize(asked.withColumn("floors", floor("ids", "matrix")), "query-blocks")
    # Buckets are numbered in order of length, so neighbours in that order share a column of tiles.
    listed = sorted(tuple(r) for r in buckets.select("bucket", "length", F.length("matrix")).collect())
    blocks_asked = asked.count()
    per_task = math.isqrt(len(listed) * blocks_asked // (4 * spark.sparkContext.defaultParallelism))
    side = max(1, min(per_task, _TILE_BYTES // max(1, *(size for _, _, size in listed))))
    names = spark.sparkContext.broadcast(np.array([bucket for bucket, _, _ in listed]))
    limits = [max(length for _, length, _ in listed[at : at + side]) for at in range(0, len(listed), side)]
    limits = spark.sparkContext.broadcast(np.array(limits))

    @F.pandas_udf("int")
    def column(bucket: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(names.value, bucket.to_numpy()) // side)

    @F.pandas_udf("array<int>")
    def reachable(matrices: pd.Series, ids: pd.Series, floors: pd.Series) -> pd.Series:
        out = []
        for i, m, f in zip(ids, matrices, floors):
            lengths, least = _lengths(unpack(i, m, "<i8")[1]), np.frombuffer(f, np.float64)
            out.append([c for c, longest in enumerate(limits.value) if (lengths * longest * _SLACK >= least).any()])
        return pd.Series(out)

    line = F.pmod(F.xxhash64("ids"), F.lit(-(-blocks_asked // side) or 1)).cast("int")
    sent = asked.select(line.alias("line"), F.explode(reachable("matrix", "ids", "floors")).alias("column"), "ids", "matrix", "floors")
    tiles = materialize(sent.select("line", "column").distinct(), "tiles")
    visited = tiles.join(buckets.select(column("bucket").alias("column"), "bucket", "ids", "matrix"), "column")
    found = (
        sent.groupBy("line", "column")
        .cogroup(visited.groupBy("line", "column"))
        .applyInPandas(lambda asked, buckets: _search_tile(asked, buckets, k), "query_id long, vec_id long, score long")
    )
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
