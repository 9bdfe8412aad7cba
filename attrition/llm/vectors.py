"""Vectors as tables: usable rows, and blocks of them as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null or empty and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def usual_size(vectors: DataFrame) -> int:
    """The number of components that most vectors ``v`` have; 0 without vectors."""
    return vectors.groupBy(F.size("v").alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).first()[0] or 0


def one_per_id(vectors: DataFrame) -> DataFrame:
    """``id`` and ``v`` with usable vectors of the usual size; of rows that repeat an id, the smallest vector."""
    used = vectors.where(F.col("id").isNotNull() & usable(F.col("v")))
    return used.where(F.size("v") == usual_size(used)).groupBy("id").agg(F.min("v").alias("v"))


def blocks(rows: DataFrame, size: int, kind: str) -> DataFrame:
    """Rows of ``id``, ``v`` as one row per up to ``size`` of them, in the order in which Spark reads them.

    Returns ``ids`` and ``matrix``, the little-endian bytes of int64 ids and of
    ``kind`` components, and ``length``, the largest vector length.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= size:
                whole = pd.concat(held)
                full = len(whole) - len(whole) % size
                yield from (_block(whole.iloc[i : i + size], kind) for i in range(0, full, size))
                held = [whole.iloc[full:]]
        rest = pd.concat(held) if held else []
        if len(rest):
            yield _block(rest, kind)

    return rows.select("id", "v").mapInPandas(pack, "ids binary, matrix binary, length double")


def _block(rows: pd.DataFrame, kind: str) -> pd.DataFrame:
    matrix = np.stack(rows["v"].to_numpy()).astype(kind)
    longest = float(np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1)).max())
    return pd.DataFrame({"ids": [rows["id"].to_numpy(np.int64).tobytes()], "matrix": [matrix.tobytes()], "length": [longest]})


def unpack(ids: bytes, matrix: bytes, kind: str) -> tuple[np.ndarray, np.ndarray]:
    names = np.frombuffer(ids, np.int64)
    return names, np.frombuffer(matrix, kind).reshape(len(names), -1)
