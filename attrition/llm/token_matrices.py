"""Token ids as packed matrices, ready to be mapped into memory by a training job.

Texts are tokenised and packed where Spark reads them; no text or id crosses
the network.  Each task gathers a bounded number of ids, packs them by
best-fit decreasing, and writes them as matrices of full rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.tokens import tokenizer_for

ROWS = 64
_GATHERED_ROWS = 8 * ROWS
_TEXTS_AT_ONCE = 256


class OpenRows:
    """Rows by free space, in a segment tree over all possible amounts of it.

    Every tree node holds the number of open rows in its range, so the row with
    the least sufficient space is found in one walk up and one down.
    """

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, row: int, space: int) -> None:
        self.rows.setdefault(space, []).append(row)
        self._change(space, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the row with the least space of at least ``least``, and that space."""
        at = least + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: what lies further right hangs on an ancestor
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        space = at - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space

    def _change(self, space: int, by: int) -> None:
        at = space + self.leaves
        while at:
            self.count[at] += by
            at >>= 1


def best_fit_decreasing(lengths: list[int], width: int) -> list[tuple[int, int]]:
    """Row and offset of each length, every row at most ``width`` long."""
    places, free, rows = [(0, 0)] * len(lengths), OpenRows(width), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            found, rows = (rows, width), rows + 1
        row, space = found
        places[i] = row, width - space
        free.add(row, space - lengths[i])
    return places


def _matrices(pieces: list[tuple], width: int, pad_id: int) -> Iterator[dict]:
    places = best_fit_decreasing([len(ids) for _, _, ids in pieces], width)
    rows = max((r for r, _ in places), default=-1) + 1
    by_matrix: list[list[int]] = [[] for _ in range(-(-rows // ROWS))]
    for i in sorted(range(len(pieces)), key=places.__getitem__):
        by_matrix[places[i][0] // ROWS].append(i)
    for k, members in enumerate(by_matrix):
        height = min(ROWS, rows - k * ROWS)
        ids, positions = np.full((height, width), pad_id, "<u4"), np.zeros((height, width), "<u2")
        starts, count = [], np.arange(width, dtype="<u2")
        for i in members:
            row, offset = places[i][0] - k * ROWS, places[i][1]
            _, _, piece = pieces[i]
            ids[row, offset : offset + len(piece)] = piece
            positions[row, offset : offset + len(piece)] = count[: len(piece)]
            starts.append(row * width + offset)
        yield {
            "rows": height,
            "input_ids": ids.tobytes(),
            "position_ids": positions.tobytes(),
            "segment_starts": starts,
            "segment_lengths": np.cumsum([len(pieces[i][2]) for i in members]).tolist(),
            "doc_ids": [pieces[i][0] for i in members],
            "doc_starts": [pieces[i][1] for i in members],
        }


def token_matrices(docs: DataFrame, tokenizer: str, end_id: int = 2, pad_id: int = 0, width: int = 4096) -> DataFrame:
    """All documents as matrices of token ids, ``width`` (at most 65535) ids a row.

    ``tokenizer`` is the text of a tokenizer's JSON file.  Each document is its
    ids and ``end_id`` (a null or empty text: only that); one longer than a row
    is cut into pieces that together hold all its ids.  Columns:

    - ``rows``: rows of this matrix, at most 64
    - ``input_ids``: little-endian unsigned 32-bit ids, row by row, filled up with ``pad_id``
    - ``position_ids``: unsigned 16-bit position in its piece of each id; it starts again at 0 with each piece
    - ``segment_starts``, ``segment_lengths``: where each piece begins in the matrix, and the cumulative lengths
    - ``doc_ids``, ``doc_starts``: each piece's document, and how many ids of it come before
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, gathered, size = tokenizer_for(shared.value), [], 0
        for batch in batches:
            ids = [None if d is None else int(d) for d in batch["doc_id"]]
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                texts = encoder.encode(batch["text"].iloc[at : at + _TEXTS_AT_ONCE])
                for doc, text in zip(ids[at:], texts):
                    whole = np.frombuffer(text + end, "<u4")
                    gathered += [(doc, s, whole[s : s + width]) for s in range(0, len(whole), width)]
                    size += len(whole)
                if size >= _GATHERED_ROWS * width:
                    for matrix in _matrices(gathered, width, pad_id):
                        yield pd.DataFrame([matrix])
                    gathered, size = [], 0
        for matrix in _matrices(gathered, width, pad_id):
            yield pd.DataFrame([matrix])

    schema = (
        "rows int, input_ids binary, position_ids binary, segment_starts array<int>, "
        "segment_lengths array<int>, doc_ids array<long>, doc_starts array<long>"
    )
    # As text, a null id stays null in pandas and a large one exact.
    slim = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return slim.mapInPandas(write, schema)
