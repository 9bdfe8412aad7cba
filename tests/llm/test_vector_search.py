import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from attrition.llm import inner_products
from attrition.llm.inner_products import largest_products
from attrition.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, score int, id string"


def odd_vectors(count=700, size=6, seed=2):
    """Vectors made up for the test: copies, ties, very different lengths, and unusable ones."""
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(0, 1) * 3 ** rng.randrange(4) for _ in range(size)], 1, "x") for i in range(count)]
    rows += [(2000 + i, rows[7][1], 1, "x") for i in range(60)] + [(3000 + i, [0.5] * size, 1, "x") for i in range(40)]
    bad = [None, [], [None] * size, [math.nan] + [1.0] * (size - 1), [math.inf] * size, [1.0] * (size + 1)]
    return rows + [(4000 + i * 50, v, 1, "x") for i, v in enumerate(bad)] + [(None, [1.0] * size, 1, "x"), rows[3], rows[3]]


def by_brute_force(rows, k, every, whole):
    usable = {}
    for i, v, *_ in rows:
        if i is not None and v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = np.array(v, np.float32).astype(np.float64)
    ids = np.array(list(usable))
    vectors = np.stack(list(usable.values()))
    vectors = np.floor(256 * vectors).astype(np.int64) if whole else vectors
    found = {}
    for q in ids[ids % every == 0]:
        scores = vectors @ vectors[ids == q][0]
        ranked = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != q)[:k]
        found[int(q)] = [(i, -s) for s, i in ranked]
    return found


def collected(df):
    found = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        assert r["rank"] == len(found[r["query_id"]]) + 1
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    return dict(found)


def test_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BUCKET", 64)
    monkeypatch.setattr(inner_products, "QUERIES", 8)
    vectors = spark.createDataFrame(odd_vectors(), SCHEMA)
    assert collected(largest_products(vectors, F.col("vec_id") % 10 == 0)) == by_brute_force(odd_vectors(), 5, 10, True)


def test_pruning_by_coordinates_loses_nothing():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-300, 300, (500, 5))
    queries = vectors[:40] + rng.integers(-3, 3, (40, 5))
    scores = queries @ vectors.T
    floors = np.sort(scores, axis=1)[:, -5].astype(float)
    found = inner_products.search_bucket(np.arange(500), vectors, np.arange(1000, 1040), queries, floors, 5)
    best = defaultdict(list)
    for q, _, s in found:
        best[q - 1000].append(s)
    assert all(sorted(best[q])[-5:] == np.sort(scores[q])[-5:].tolist() for q in range(40))


def test_tiles_of_several_blocks_find_what_single_ones_find():
    """Floors raised from bucket to bucket lose no result, ties included."""
    rng = np.random.default_rng(4)
    vectors = rng.integers(-4, 5, (600, 5))
    vectors = vectors[np.argsort(-(vectors**2).sum(axis=1), kind="stable")]
    pack = lambda ids, rows: {"ids": ids.astype("<i8").tobytes(), "matrix": rows.astype("<i8").tobytes()}
    ids = np.arange(600)
    buckets = pd.DataFrame([{"bucket": b, **pack(ids[at : at + 50], vectors[at : at + 50])} for b, at in enumerate(range(0, 600, 50))])
    asked = pd.DataFrame([{**pack(part, vectors[part]), "floors": np.full(len(part), -np.inf).tobytes()} for part in (ids[::20], ids[7::90])])
    found = inner_products._search_tile(asked, buckets, 5)
    scores = vectors @ vectors.T
    for q in [*ids[::20], *ids[7::90]]:
        exact = sorted((-scores[q, i], i) for i in ids if i != q)[:5]
        mine = found[found["query_id"] == q]
        assert sorted(zip(-mine["score"], mine["vec_id"])) == exact
