"""Stretches of text that repeat themselves: every maximal run of words with a period.

A run shows up while its words are read one by one.  All stretches that end at the
present word are nodes on one path of the suffix automaton's tree, and where the
latest earlier end of such a stretch is no further back than it is long, the words
repeat with that distance.  Earlier ends change for a whole path with each word;
a link-cut tree keeps the path as a few segments of equal last end, so only these
are looked at and recoloured.

Most texts have no such run.  Inside a run, every sequence of ``GRAM`` words comes
again one period later, so only stretches made of repeated sequences are searched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: A run is longer than its period by at least this many words: 24 - 8 if the period is at most 8, else 2 * 9.
GRAM = 16
_ODD = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def _suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of ``words`` as a tree: parent and length of each state, and the state of each prefix.

    States are numbered from 1, the root; 0 stands for none.
    """
    follow: list[dict[int, int]] = [{}, {}]
    parent, length, prefixes = [0, 0], [-1, 0], []
    last = 1
    for word in words:
        state = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        at = last
        while at and word not in follow[at]:
            follow[at][word] = state
            at = parent[at]
        if not at:
            parent.append(1)
        else:
            known = follow[at][word]
            if length[known] == length[at] + 1:
                parent.append(known)
            else:
                copy = state + 1
                parent += [copy, parent[known]]
                follow.append(follow[known].copy())
                length.append(length[at] + 1)
                parent[known] = copy
                while at and follow[at].get(word) == known:
                    follow[at][word] = copy
                    at = parent[at]
        last = state
        prefixes.append(state)
    return parent, length, prefixes


class LastEnds:
    """The latest position at which the stretches of each tree node ended, by path segments.

    Each segment is a splay tree ordered by depth; its root holds the position, and
    points to the node above the segment.
    """

    def __init__(self, parent: list[int]):
        self.up = parent
        self.left, self.right = [0] * len(parent), [0] * len(parent)
        self.end = [-1] * len(parent)

    def _raise(self, x: int) -> None:
        """Make ``x`` the root of its segment's splay tree."""
        up, left, right, end = self.up, self.left, self.right, self.end
        while True:
            y = up[x]
            if left[y] != x and right[y] != x:
                return
            z = up[y]
            inner = z and (left[z] == y or right[z] == y)
            if inner and (left[y] == x) == (left[z] == y):
                steps = (y, x)
            elif inner:
                steps = (x, x)
            else:
                steps = (x,)
            for low in steps:
                high = up[low]
                top = up[high]
                if left[high] == low:
                    moved = left[high] = right[low]
                    right[low] = high
                else:
                    moved = right[high] = left[low]
                    left[low] = high
                if moved:
                    up[moved] = high
                up[high], up[low] = low, top
                if top and left[top] == high:
                    left[top] = low
                elif top and right[top] == high:
                    right[top] = low
                else:
                    end[low] = end[high]

    def visit(self, node: int, position: int) -> list[tuple[int, int]]:
        """Let all stretches from the root to ``node`` end at ``position``.

        Returns the deepest node of each segment on the way, and its end until now.
        """
        up, right, end = self.up, self.right, self.end
        found, below = [], 0
        while node:
            self._raise(node)
            before = end[node]
            if before >= 0:
                found.append((node, before))
            deeper = right[node]
            if deeper:
                end[deeper] = before
            right[node] = below
            below, node = node, up[node]
        end[below] = position
        return found


def _search(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``LEAST_PERIODS`` periods in ``words``."""
    parent, length, prefixes = _suffix_tree(words)
    last_ends, found = LastEnds(parent), {}
    for at, state in enumerate(prefixes):
        for node, before in last_ends.visit(state, at):
            period = at - before
            if length[node] >= (LEAST_PERIODS - 1) * period:
                # Seen again with each word that goes on with the run; the last one sets its end.
                found[at + 1 - length[node] - period, period] = at + 1
    return [(start, end - start, period) for (start, period), end in found.items()]


def _repeated(words: list[bytes]) -> list[tuple[int, int]]:
    """Stretches (begin, end) outside which there can be no run.

    Equal hashes stand for equal sequences; a chance match only adds a stretch.
    """
    grams = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for i, factor in enumerate(_ODD):
        grams = grams[: -(1 << i)] * factor + grams[1 << i :]
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return []
    apart = np.full(len(grams), len(words))  # to the nearest equal sequence
    first, second = order[same], order[same + 1]
    apart[first] = second - first
    apart[second] = np.minimum(apart[second], second - first)
    stretches = _covered(np.flatnonzero(apart < len(words)), len(words))
    # A run holds three periods, so its sequences come again within a third of their stretch.
    room = np.zeros(len(words), np.int64)
    for begin, end in stretches:
        room[begin:end] = end - begin
    return _covered(np.flatnonzero(LEAST_PERIODS * apart <= room[: len(grams)]), len(words))


def _covered(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    change = np.zeros(size + 1, np.int64)
    change[starts] += 1
    change[starts + GRAM] -= 1
    inside = np.concatenate([[False], np.cumsum(change) > 0])
    edges = np.flatnonzero(np.diff(inside)).tolist()
    return [(a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a >= LEAST_WORDS]


def runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run, by start and period.

    A run has at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods.
    """
    if len(words) < LEAST_WORDS:
        return []
    found = []
    for begin, end in _repeated(words):
        number: dict[bytes, int] = {}
        numbers = [number.setdefault(w, len(number)) for w in words[begin:end]]
        found += [(begin + start, length, period) for start, length, period in _search(numbers) if length >= LEAST_WORDS]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of each run left, unless another run drops it."""
    keep = np.ones(len(words), bool)
    for start, length, period in found:
        keep[start + period : start + length] = False
    return [w for w, k in zip(words, keep.tolist()) if k]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every whole text, and the text without their repetitions.

    ``docs`` has ``doc_id`` and ``text``; a null text has no words.  Returns ``doc_id``,
    ``runs`` (start in words from 0, length and period in words, by start and period)
    and ``collapsed``, the words that are left, joined by single blanks.  Every row is
    searched by itself, repeated rows too.  Memory grows with the longest stretch of
    repeated words in one text, by somewhat under a kilobyte a word.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    def search(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = text.split()
            found = runs(words)
            left = collapse(words, found) if found else words
            out.append(([dict(zip(("start", "length", "period"), run)) for run in found], b" ".join(left)))
        return pd.DataFrame(out, columns=["runs", "collapsed"])

    found = docs.select("doc_id", search(F.coalesce("text", F.lit("")).cast("binary")).alias("found"))
    return found.select("doc_id", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))
