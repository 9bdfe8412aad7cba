"""Text quality by a factorisation machine.

A text becomes a sparse vector of hashed words, binned statistics of its
structure and binned numeric metadata.  The machine gives every feature a
weight and a short vector; each pair of features interacts by the product of
their vectors.  Summed over all pairs that costs only one pass over the
features, since the sum of products is half of (square of the sum minus sum
of the squares).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 16
BINS = 12
STATISTICS = 13


def _bin(share: float) -> int:
    """Bin of a value from 0 to 1; finer near 0, where most shares lie."""
    return min(BINS - 1, int(BINS * share**0.5))


def _structure(raw: bytes, words: list[bytes], distinct: int, most: int, again: int) -> list[int]:
    """Bin of each structure statistic of a text."""
    n, chars = len(words), max(1, len(raw))
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower = int(kinds[65:91].sum()), int(kinds[97:123].sum())
    digits, beyond = int(kinds[48:58].sum()), int(kinds[128:].sum())
    stops = int(kinds[[33, 44, 46, 58, 59, 63]].sum())
    symbols = int(kinds[33:127].sum()) - upper - lower - digits - stops
    lines = raw.split(b"\n")
    return [
        _bin(upper / max(1, upper + lower)),
        _bin(digits / chars),
        _bin(beyond / chars),
        _bin(min(1.0, stops / max(1, n))),
        _bin(symbols / chars),
        _bin(min(1.0, int(kinds[33]) / max(1, n))),
        _bin(distinct / max(1, n)),
        _bin(most / max(1, n)),
        _bin(again / max(1, n)),
        _bin(min(1.0, chars / max(1, n) / 25)),
        _bin(len(set(lines)) / len(lines)),
        _bin(min(1.0, n / len(lines) / 100)),
        min(BINS - 1, n.bit_length()),
    ]


def features(text: bytes | None, metadata: tuple[float, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text; a null text counts as empty, missing metadata has its own bin."""
    raw = text or b""
    words = raw.lower().split()
    crc = zlib.crc32
    hashed = np.fromiter((crc(w) % WORD_BUCKETS for w in words), np.int64)
    again = int(np.count_nonzero(hashed[1:] == hashed[:-1]))
    buckets, counts = np.unique(hashed, return_counts=True)
    weights = np.log1p(counts)
    weights /= max(1e-9, float(np.sqrt(weights @ weights)))
    bins = _structure(raw, words, len(buckets), int(counts.max(initial=0)), again)
    bins += [min(BINS - 2, int(np.log2(1 + abs(m)) / 2)) if np.isfinite(m) else BINS - 1 for m in metadata]
    other = WORD_BUCKETS + BINS * np.arange(len(bins)) + np.array(bins)
    return np.concatenate([buckets, other]), np.concatenate([weights, np.full(len(bins), len(bins) ** -0.5)])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Margins of rows laid end to end; ``starts`` holds where each begins."""
        scaled = self.vectors[index] * value[:, None]
        total = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled * scaled, starts)
        return self.bias + np.add.reduceat(self.weights[index] * value, starts) + 0.5 * (total**2 - squares).sum(axis=1)


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    metadata_columns: int = 0,
    rank: int = 8,
    updates: int = 600,
    rate: float = 0.1,
    decay: float = 1e-5,
    batch: int = 128,
    seed: int = 7,
) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss, in which both labels weigh the same however rare one is.

    The number of updates is fixed, so that few rows are gone through more often.
    """
    share = float(labels.mean()) if len(labels) else 0.5
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) if 0 < share < 1 else np.ones(len(labels))
    random = np.random.default_rng(seed)
    size = WORD_BUCKETS + BINS * (STATISTICS + metadata_columns)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32), random.normal(0, 0.05, (size, rank)).astype(np.float32))
    grown_w, grown_v, grown_b = np.full(size, 1e-2, np.float32), np.full((size, rank), 1e-2, np.float32), 1e-2
    order = np.zeros(0, np.int64)
    for _ in range(updates if rows else 0):
        if not len(order):
            order = random.permutation(len(rows))
        chosen, order = order[:batch], order[batch:]
        lengths = np.array([len(rows[i][0]) for i in chosen])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        index = np.concatenate([rows[i][0] for i in chosen])
        value = np.concatenate([rows[i][1] for i in chosen]).astype(np.float32)
        error = (_sigmoid(model.margin(index, value, starts)) - labels[chosen]) * weight[chosen]
        scaled = model.vectors[index] * value[:, None]
        total = np.add.reduceat(scaled, starts)
        each = (np.repeat(error, lengths) * value).astype(np.float32)
        slope = each[:, None] * (np.repeat(total, lengths, axis=0) - scaled)
        used, back = np.unique(index, return_inverse=True)
        by = np.argsort(back, kind="stable")
        first = np.concatenate([[0], np.flatnonzero(np.diff(back[by])) + 1])
        slope_w = np.add.reduceat(each[by], first) / len(chosen) + decay * model.weights[used]
        slope_v = np.add.reduceat(slope[by], first) / len(chosen) + decay * model.vectors[used]
        slope_b = float(error.mean())
        grown_w[used] += slope_w**2
        grown_v[used] += slope_v**2
        grown_b += slope_b**2
        model.weights[used] -= rate * slope_w / np.sqrt(grown_w[used])
        model.vectors[used] -= rate * slope_v / np.sqrt(grown_v[used])
        model.bias -= rate * slope_b / grown_b**0.5
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), max_rows: int = 6000
) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other rows are ignored).
    Without any usable label the model gives every text 0.5.
    """
    sample = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.pandas_udf("index array<int>, value array<float>")
    def vectors(texts: pd.Series, *extra: pd.Series) -> pd.DataFrame:
        rows = [features(t, m) for t, m in zip(texts, _numbers(len(texts), extra))]
        return pd.DataFrame({"index": [r[0] for r in rows], "value": [r[1] for r in rows]}, columns=["index", "value"])

    found = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"), *(F.col(m).cast("double") for m in metadata))
        .join(F.broadcast(sample), "doc_id")  # at most max_rows rows
        .groupBy("doc_id", "quality")
        .agg(*(F.max(c).alias(c) for c in ("text", *metadata)))
        .select("doc_id", "quality", vectors("text", *metadata).alias("x"))
        .select("doc_id", "quality", "x.index", "x.value")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    rows = [(np.asarray(i, np.int64), np.asarray(v)) for i, v in zip(found["index"], found["value"])]
    return fit(rows, found["quality"].to_numpy(np.float64), len(metadata))


def quality_score(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",)) -> Column:
    """Probability that a text is good, from 0 to 1; null and empty texts are scored like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the feature space

    @F.pandas_udf("double")
    def score(texts: pd.Series, *extra: pd.Series) -> pd.Series:
        scores = []
        for text, numbers in zip(texts, _numbers(len(texts), extra)):
            index, value = features(text, numbers)
            scores.append(shared.value.margin(index, value, np.zeros(1, np.int64))[0])
        return pd.Series(_sigmoid(np.array(scores, np.float64)))

    return score(F.col("text").cast("binary"), *(F.col(m).cast("double") for m in metadata))


def _numbers(rows: int, columns: tuple[pd.Series, ...]) -> list[tuple[float, ...]]:
    return list(zip(*(c.to_numpy(np.float64, na_value=np.nan) for c in columns))) if columns else [()] * rows
