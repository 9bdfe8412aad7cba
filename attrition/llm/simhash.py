"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Each document gets a 64-bit fingerprint of its word shingles.  Documents whose
fingerprints differ in few bits are linked, and links are followed to whole
groups.  Equal fingerprints are first reduced to one code, so a text copied a
million times is searched once.

The search uses trees whose children are keyed by their Hamming distance to
the parent (BK-trees).  One tree over all codes would not fit a machine, and
searching every code in every shard's tree would grow with the square of the
corpus.  So the 64 bits are cut into ``radius + 2`` blocks: codes within the
radius agree in at least two whole blocks, and every code is sent to the shard
of each pair of its block values.  A tree per shard then finds every link.

Very many codes that lie close together would crowd a few shards.  The codes
of a crowded shard are dealt anew by finer blocks, of which more must agree, so
that few different codes can meet in one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.tables import free_name, materialize

SEED = 42
_SLICE = 4096
#: Blocks that must agree to meet in a shard, and in one that parts a crowded shard.
_COARSE, _FINE = 2, 7


def simhash(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text.

    A-Z is lower-cased; each run of ``shingle`` words, repeats included, is
    hashed with XXH64; a bit is set if it is set in over half the hashes.  A
    shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at : at + _SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Column form of :func:`simhash`; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


class BKTree:
    """Distinct 64-bit codes; the children of a node are keyed by their Hamming distance to it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.astype(np.uint64)
        values = self.codes.tolist()
        self.children: list[dict[int, int]] = [{} for _ in values]
        for i in range(1, len(values)):
            at = 0
            while (nxt := self.children[at].setdefault((values[i] ^ values[at]).bit_count(), i)) != i:
                at = nxt

    def groups(self, radius: int) -> np.ndarray:
        """For each code, the position of the first code reachable over links of at most ``radius`` bits.

        All codes descend the tree together; a code follows an edge only if its
        distance to the parent is within ``radius`` of the edge's key.
        """
        first = np.arange(len(self.codes))
        stack = [(0, first)]
        while stack:
            node, asking = stack.pop()
            distance = np.bitwise_count(self.codes[asking] ^ self.codes[node]).astype(np.int64)
            met = np.unique(first[asking[distance <= radius]])
            if len(met) > 1:
                first[np.isin(first, met)] = met[0]
            for key, child in self.children[node].items():
                near = asking[np.abs(distance - key) <= radius]
                if len(near):
                    stack.append((child, near))
        return first


def _shards(codes: DataFrame, radius: int, agree: int) -> DataFrame:
    """``shard`` and ``code``: one row for each choice of ``agree`` blocks, with a key of the bits in them.

    Of ``radius + agree`` blocks, codes within the radius have at least ``agree`` in common.
    """
    blocks = radius + agree
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(list(zip(edges, edges[1:])), agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.transform(F.array(*map(F.lit, signed)), lambda mask: F.xxhash64(mask, F.col("code").bitwiseAND(mask)))
    return codes.select(F.explode(keys).alias("shard"), "code")


def linked_codes(codes: DataFrame, radius: int, crowd: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``code`` values within ``radius`` bits (under 31) of each other.

    Only enough links to hold each group together are returned, not all pairs.
    Shards of more than ``crowd`` codes are parted by finer blocks.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _runs(batches):
            of = BKTree(shard).groups(radius)
            rest = np.flatnonzero(of != np.arange(len(of)))
            if len(rest):
                yield pd.DataFrame({"a": shard[rest].view(np.int64), "b": shard[of[rest]].view(np.int64)})

    coarse = _shards(codes, radius, _COARSE)
    crowded = materialize(coarse.groupBy("shard").count().where(F.col("count") > crowd).select("shard"), "crowded-shards")
    close = coarse.join(crowded, "shard", "left_semi").select("code").distinct()
    shards = coarse.join(crowded, "shard", "left_anti").unionAll(_shards(close, radius, _FINE))
    return shards.repartition("shard").sortWithinPartitions("shard").mapInPandas(search, "a long, b long").distinct()


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """Codes of each shard that has at least two, from rows sorted by shard."""
    shard, held = None, []
    for batch in batches:
        keys, codes = batch["shard"].to_numpy(), batch["code"].to_numpy().view(np.uint64)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        inner = np.flatnonzero(np.diff(starts) > 1)
        if keys[0] != shard:
            if sum(map(len, held)) > 1:
                yield np.concatenate(held)
            shard, held = keys[0], []
        held.append(codes[: starts[1]])
        if len(starts) > 2:
            if sum(map(len, held)) > 1:
                yield np.concatenate(held)
            yield from (codes[starts[i] : starts[i + 1]] for i in inner if 0 < i < len(starts) - 2)
            shard, held = keys[-1], [codes[starts[-2] :]]
    if sum(map(len, held)) > 1:
        yield np.concatenate(held)


def group_by_fingerprint(rows: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``root`` and ``component_id`` to rows with a ``doc_id`` and a ``code`` (fingerprint).

    Rows belong together if a chain of codes, each at most ``radius`` bits from
    the next, connects them; ``root`` is the group's smallest code and
    ``component_id`` its smallest ``doc_id``.  Repeated rows and ids stay; a group whose ids are all null has a null
    ``component_id``.  ``rows`` is read more than once: pass a written table.
    """
    classes = materialize(rows.groupBy("code").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = materialize(connected_components(linked_codes(classes, radius)), "roots")
    members = classes.join(roots, classes["code"] == roots["node"], "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root")
    )
    smallest = materialize(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "smallest")
    named = materialize(members.join(smallest, "root").select("code", "root", "component_id"), "components")
    return rows.join(named, "code")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document."""
    codes = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("code")), "fingerprints")
    return group_by_fingerprint(codes, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep one row of each near-duplicate group: that of the smallest ``doc_id``.

    All columns of ``docs`` are kept.  Among repeated rows of that id any one
    stays; a group without ids keeps one row too.
    """
    row, code = free_name(docs, "row_number"), free_name(docs, "code")
    numbered = materialize(
        docs.withColumns({row: F.monotonically_increasing_id(), code: fingerprint(F.col("text"), shingle)}), "documents"
    )
    slim = numbered.select("doc_id", F.col(code).alias("code"), F.col(row).alias("row"))
    kept = materialize(
        group_by_fingerprint(slim, radius)
        .where("doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("row").alias("kept")),
        "kept",
    )
    return numbered.join(kept, numbered[row] == kept["kept"], "left_semi").select(*docs.columns)
