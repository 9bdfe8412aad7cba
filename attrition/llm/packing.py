"""Packing tokenised documents into fixed-length sequences, shortest pack first.

Only the histogram of piece lengths is packed, not the pieces: lengths are
placed longest first, each into the packs that are shortest so far, and equal
packs are kept as one pattern with a count.  The histogram has at most one row
per length, so this takes the same time for any corpus.  Each place in a
pattern then stands for a range of ranks among the pieces of one length, and
every piece finds its sequence by its own rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.tables import materialize
from attrition.llm.tokens import tokenizer_for

_TEXTS_AT_ONCE = 256
_PIECES = "doc_id {id}, start long, length int, ids_crc32 long, doc_tokens long, part int, place long"


@dataclass(frozen=True)
class Pattern:
    """``count`` sequences that hold the same lengths: (length, how many of it), in order."""

    count: int
    lengths: tuple[tuple[int, int], ...]


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack ``histogram`` (length to number of pieces) into sequences of at most ``capacity``.

    A length that fits no open pack opens new ones, each filled with as many
    of it as it holds.
    """
    packs: dict[int, Counter] = defaultdict(Counter)  # by tokens used: lengths held, and how many such packs
    used: list[int] = []

    def put(size: int, lengths: tuple, count: int) -> None:
        if size not in packs:
            heapq.heappush(used, size)
        packs[size][lengths] += count

    for length, left in sorted(histogram.items(), reverse=True):
        while left and used and used[0] + length <= capacity:
            size = used[0]
            lengths, count = packs[size].popitem()
            if not packs[size]:
                del packs[size]
                heapq.heappop(used)
            taken = min(left, count)
            if taken < count:
                put(size, lengths, count - taken)
            put(size + length, _with(lengths, length, 1), taken)
            left -= taken
        if left:
            each = capacity // length
            if left >= each:
                put(each * length, ((length, each),), left // each)
            if left % each:
                put(left % each * length, ((length, left % each),), 1)
    return [Pattern(n, lengths) for size in sorted(packs) for lengths, n in packs[size].items()]


def _with(lengths: tuple, length: int, more: int) -> tuple:
    if lengths and lengths[-1][0] == length:
        return (*lengths[:-1], (length, lengths[-1][1] + more))
    return (*lengths, (length, more))


class Places:
    """Where the piece of a given length and rank goes."""

    def __init__(self, patterns: list[Pattern]):
        next_rank, sequence, rows = Counter(), 0, []
        for pattern in patterns:
            offset = 0
            for length, each in pattern.lengths:
                rows.append((length << 40 | next_rank[length], next_rank[length], sequence, offset, each))
                next_rank[length] += pattern.count * each
                offset += length * each
            sequence += pattern.count
        self.table = np.array(sorted(rows), np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        at = np.searchsorted(self.table[:, 0], length << 40 | rank, side="right") - 1
        _, first, sequence, offset, each = self.table[at].T
        return sequence + (rank - first) // each, offset + (rank - first) % each * length


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` ids of each document's ids and ``end_id``.

    ``part`` and ``place`` number the pieces of equal length within one task;
    they hold only once the result is written.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = tokenizer_for(shared.value), TaskContext.get().partitionId()
        seen = Counter()
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                rows = []
                some = batch.iloc[at : at + _TEXTS_AT_ONCE]
                for doc, ids in zip(some["doc_id"].astype(object), encoder.encode(some["text"])):
                    ids += end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start : start + 4 * capacity]
                        size = len(piece) // 4
                        rows.append((doc, start // 4, size, zlib.crc32(piece), len(ids) // 4, part, seen[size]))
                        seen[size] += 1
                out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"])
                yield out.astype({"doc_id": some["doc_id"].dtype})

    schema = _PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids.

    ``tokenizer`` is the text of a tokenizer's JSON file.  A document is its
    ids and ``end_id`` (a null or empty text: only that); one longer than a
    sequence is cut into full sequences and a rest.  Returns one row per piece:
    ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32`` (of its little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.
    """
    pieces = materialize(token_pieces(docs, tokenizer, end_id, capacity), "pieces")
    sums = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(Places(shortest_pack_first(histogram, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sums.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return (
        pieces.join(first, ["length", "part"])
        .withColumn("at", place("length", F.col("first") + F.col("place")))
        .select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "at.*")
    )
