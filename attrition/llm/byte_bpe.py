"""Byte-level BPE: texts to token ids and back, from a file of ranks.

A text is split into words first.  A word that is itself a token, as most are, is
found in two steps that need no search: a minimal perfect hash names the only
place where it could stand in the table of tokens, and one comparison tells
whether it does.  Any other word is merged from its bytes, lowest rank first: a short
one by looking for the lowest rank each time, a long one with a heap over a linked
list, so that a word of any length takes n log n steps.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How this family of vocabularies splits a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_CUT = re.compile(r" (?=\S)")
#: Latin letters, which are one word in any version of Unicode.
_is_word = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u02af]+").fullmatch
_SHORT = 32
_KEYS_PER_BUCKET = 2
_SHIFTS_AT_ONCE = 64
_CACHED_WORDS, _CACHED_CHUNKS = 50_000, 300_000
#: Odd factors that mix hashes, and the largest 64-bit number.
_SPREAD, _MIX, _ALL = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _slots(hashes: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Place of each hash when its bucket is moved by ``shifts``."""
    mixed = (hashes ^ (shifts * np.uint64(_SPREAD))) * np.uint64(_MIX)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """A place of its own in ``range(len(keys))`` for every key, with no place left over.

    Keys fall into small buckets.  The largest buckets are placed first, each by
    the first shift that puts all its keys on free places; a bucket of a single
    key is given a free place outright, stored as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.shifts = [0] * (self.size // _KEYS_PER_BUCKET + 1)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("keys repeat")
        buckets = ((hashes >> np.uint64(32)) % np.uint64(len(self.shifts))).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        first = np.flatnonzero(np.diff(buckets[order], prepend=-1))
        members = sorted(np.split(order, first[1:]), key=len, reverse=True) if len(order) else []
        free = np.ones(self.size, bool)
        single = next((i for i, m in enumerate(members) if len(m) == 1), len(members))
        for some in members[:single]:
            tried = 0
            while True:
                slots = _slots(hashes[some], np.arange(tried, tried + _SHIFTS_AT_ONCE, dtype=np.uint64)[:, None], self.size)
                ordered = np.sort(slots, axis=1)
                fits = free[slots].all(axis=1) & (np.diff(ordered, axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                tried += _SHIFTS_AT_ONCE
            found = int(fits.argmax())
            self.shifts[buckets[some[0]]] = tried + found
            free[slots[found]] = False
        for some, slot in zip(members[single:], np.flatnonzero(free).tolist()):
            self.shifts[buckets[some[0]]] = -slot - 1

    def find(self, key: bytes) -> int:
        """The only place where ``key`` can be; a key that was never placed gets any."""
        hashed = xxhash.xxh64_intdigest(key)
        shift = self.shifts[(hashed >> 32) % len(self.shifts)]
        if shift < 0:
            return -shift - 1
        mixed = (hashed ^ (shift * _SPREAD & _ALL)) * _MIX & _ALL
        return (mixed ^ (mixed >> 31)) % self.size


class Recent(dict):
    """Ids of texts in recent use: at most ``size`` of them, and as many older ones.  A new text is encoded when asked for."""

    def __init__(self, size: int, encode: Callable[[str], bytes]):
        self.size, self.encode = size, encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self.size:
            self.older = {}  # freed before the copy is made
            self.older = dict(self)
            self.clear()
        ids = self.older.get(text)
        if ids is None:
            ids = self.encode(text)
        self[text] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary, which must hold every single byte.

    ``pattern`` splits texts into words; as in the usual one, a blank before a visible
    character must always begin a word, and letters after it belong to that word.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.pattern = regex.compile(pattern)
        self.places = PerfectHash(list(ranks))
        self.tokens: list[bytes] = [b""] * len(ranks)
        for token in ranks:
            self.tokens[self.places.find(token)] = token
        self.ids = [struct.pack("<I", ranks[t]) for t in self.tokens]
        self.singles = [ranks[bytes([b])] for b in range(256)]
        self.size = max(ranks.values()) + 1
        self.by_id: list[bytes | None] = [None] * self.size
        for token, rank in ranks.items():
            self.by_id[rank] = token
        #: Joint rank of two tokens, by the first's rank times ``size`` plus the second's.
        self.joints = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        #: The same for two single bytes, shifted by 32 bits; below 0 where there is none.
        self.pairs = [r << 32 if (r := ranks.get(bytes([a, b]), -1)) >= 0 else -1 for a in range(256) for b in range(256)]
        #: The same as plain ranks; ``size`` where there is none.
        self.short_pairs = [self.size if r < 0 else r >> 32 for r in self.pairs]
        #: Ids of words, and of chunks with the blank before them.
        self.words, self.chunks = Recent(_CACHED_WORDS, self._encode_word), Recent(_CACHED_CHUNKS, self._encode_chunk)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: neighbours are joined in the order of their joint rank, leftmost first."""
        return self._merge_short(word) if len(word) <= _SHORT else self._merge_long(word)

    def _merge_short(self, word: bytes) -> list[int]:
        size, rank, none, pairs = self.size, self.joints.get, self.size, self.short_pairs
        ids = [self.singles[b] for b in word]
        #: Joint rank of each place and the next.
        joint = [pairs[a << 8 | b] for a, b in zip(word, word[1:])]
        while joint and (lowest := min(joint)) < none:
            i = joint.index(lowest)
            ids[i] = lowest
            del ids[i + 1], joint[i]
            if i < len(joint):
                joint[i] = rank(lowest * size + ids[i + 1], none)
            if i:
                joint[i - 1] = rank(ids[i - 1] * size + lowest, none)
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        size, rank, push, pop = self.size, self.joints.get, heappush, heappop
        ids = [self.singles[b] for b in word]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        #: The heap's entry for each place and the next: their joint rank above, the place in the low 32 bits.
        pairs = self.pairs
        joint = [-1 if (r := pairs[a << 8 | b]) < 0 else r | i for i, (a, b) in enumerate(zip(word, word[1:]))]
        joint.append(-1)
        heap = [entry for entry in joint if entry >= 0]
        heapify(heap)
        while heap:
            lowest = pop(heap)
            i = lowest & 0xFFFFFFFF
            if joint[i] != lowest:
                continue  # one of the two has been joined with another since
            gone = after[i]
            end = after[i] = after[gone]
            ids[i] = now = lowest >> 32
            ids[gone] = joint[i] = joint[gone] = -1
            if end < n:
                before[end] = i
                if (new := rank(now * size + ids[end])) is not None:
                    joint[i] = new = new << 32 | i
                    push(heap, new)
            if i:
                left = before[i]
                if (new := rank(ids[left] * size + now)) is None:
                    joint[left] = -1
                else:
                    joint[left] = new = new << 32 | left
                    push(heap, new)
        return [i for i in ids if i >= 0]

    def _encode_word(self, word: str) -> bytes:
        key = word.encode()
        place = self.places.find(key)
        if self.tokens[place] == key:
            return self.ids[place]
        ids = self.merge(key)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.pattern.findall(text)))

    def _encode_chunk(self, chunk: str) -> bytes:
        if _is_word(chunk):
            return self._encode_word(" " + chunk)
        first, *others = self.pattern.findall(" " + chunk)
        if not others:
            return self._encode_word(first)
        return self.chunks[first[1:]] + b"".join(map(self.words.__getitem__, others))

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text.

        No word of a text reaches over a blank that stands before another visible character,
        so the text is cut there first.  The ids of recent chunks and words are kept.
        """
        first, *chunks = _CUT.split(text)
        return self._encode_words(first) + b"".join(map(self.chunks.__getitem__, chunks))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.by_id.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def token_ids(spark: SparkSession, text: Column, encoder: ByteBpe) -> Column:
    """Ids of each whole text as little-endian unsigned 32-bit integers; none for a null or empty text."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encode = shared.value.encode
        return pd.Series([encode(t.decode("utf-8", "replace")) for t in texts], dtype=object)

    return encode(F.coalesce(text, F.lit("")).cast("binary"))


def token_text(spark: SparkSession, ids: Column, encoder: ByteBpe) -> Column:
    """The bytes that each row of ids stands for; null for null ids."""
    shared = spark.sparkContext.broadcast(encoder)

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        decode = shared.value.decode
        return pd.Series([None if r is None else decode(r) for r in rows], dtype=object)

    return decode(ids)
