"""Chat formatting with the cheapest repair of each conversation's roles.

Legal conversations follow an automaton: an optional system turn, then user and
assistant in turn.  Where the given turns break it, they are merged with the
turn before, relabelled, or an empty turn is inserted.  The cost of taking one
turn from state to state is a small matrix that depends only on its role, so
the cheapest repair is a shortest path, and the matrices of a stretch of turns
combine into one.  A conversation too long for one task is therefore cut into
stretches, solved between stretches first and then inside each.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.tables import materialize

STATES = ("", "system", "user", "assistant")
_BLOCKED = 1e9


@dataclass(frozen=True)
class ChatRules:
    """The automaton, the costs of repairs, and how turns are written."""

    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    merge: float = 1.0
    relabel: float = 2.0
    unknown: float = 0.5
    insert: float = 3.0
    begin: str = "<|{role}|>\n"
    end: str = "<|end|>\n"
    between: str = "\n\n"

    def insertions(self, before: str, role: str) -> list[str] | None:
        """Fewest empty turns that make ``role`` legal after ``before``; None if there is no way."""
        paths, seen = [[before]], {before}
        while paths:
            path = paths.pop(0)
            if role in self.follows[path[-1]]:
                return path[1:]
            for nxt in self.follows[path[-1]]:
                if nxt not in seen:
                    seen.add(nxt)
                    paths.append([*path, nxt])
        return None

    def merges(self, before: str, role: str) -> bool:
        added = self.insertions(before, role)
        return before == role != "" and (added is None or self.merge <= self.insert * len(added))

    def step_costs(self, given: str | None) -> np.ndarray:
        """Cost of taking a turn with role ``given`` from each state to each state."""
        costs = np.full((len(STATES), len(STATES)), _BLOCKED)
        for i, before in enumerate(STATES):
            for j, role in enumerate(STATES[1:], 1):
                label = 0.0 if role == given else self.relabel if given in STATES[1:] else self.unknown
                added = self.insertions(before, role)
                if self.merges(before, role):
                    costs[i, j] = label + self.merge
                elif added is not None:
                    costs[i, j] = label + self.insert * len(added)
        return costs


def cheapest_path(steps: list[np.ndarray], begin: int = 0, end: int | None = None) -> tuple[list[int], float]:
    """States after each step on the cheapest way from ``begin`` (to ``end``, if given), and its cost."""
    cost, back = np.full(len(STATES), _BLOCKED), []
    cost[begin] = 0
    for step in steps:
        through = cost[:, None] + step
        back.append(through.argmin(axis=0))
        cost = through.min(axis=0)
    at = int(cost.argmin()) if end is None else end
    total, states = float(cost[at]), []
    for origin in reversed(back):
        states.append(at)
        at = int(origin[at])
    return states[::-1], total


def _combined(steps: list[np.ndarray]) -> np.ndarray:
    """Cheapest costs of a whole stretch, from each state to each state."""
    whole = np.full((len(STATES), len(STATES)), _BLOCKED)
    np.fill_diagonal(whole, 0)
    for step in steps:
        whole = (whole[:, :, None] + step[None]).min(axis=1)
    return whole


def format_chats(turns: DataFrame, rules: ChatRules = ChatRules()) -> DataFrame:
    """Repair and render conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, then role, the first 64 characters and a hash of the text, so
    the order of the rows does not matter; a null ``turn`` comes first, a null text is empty, and rows with a null ``conv_id`` are one
    conversation.  Roles are compared without case and outer blanks; an unknown
    or null role is cheaply relabelled.  Returns ``conv_id``, ``piece``,
    ``pieces``, ``text``, ``roles`` (of the repaired turns that begin in the
    piece) and ``cost``, the repair's cost in it.  A conversation is one piece unless it
    spans partitions of the sorted turns; its texts in the order of ``piece``
    are then the whole.
    """
    role = F.lower(F.trim("role"))
    named = turns.select(
        F.col("conv_id").cast("string").alias("conv"), "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.substring("text", 1, 64).alias("head"), F.xxhash64("text").alias("tie"),
    )
    order = ["conv", "turn", "role", "head", "tie"]
    ranged = named.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(
        ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "turns"
    )
    known = {r: rules.step_costs(r) for r in (*STATES[1:], None)}
    steps_of = lambda roles: [known.get(r, known[None]) for r in roles]

    # Stretches of the few conversations that go on in the next partition: at most two per partition.
    ends = placed.groupBy(F.col("conv").alias("spans")).agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        whole = _combined(steps_of(rows["role"]))
        return pd.DataFrame({"conv": rows["conv"].iloc[:1], "part": rows["part"].iloc[:1], "costs": [whole.ravel()]})

    long = placed.select("conv", "part", "place", "role").join(F.broadcast(ends), F.col("conv").eqNullSafe(F.col("spans")), "left_semi")
    stretches = long.groupBy("conv", "part").applyInPandas(combine, "conv string, part int, costs array<double>").toPandas()
    fixed: dict[tuple[str | None, int], tuple[int, int, int, int]] = {}
    stretches["conv"] = stretches["conv"].astype(object).where(stretches["conv"].notna(), None)
    rows = sorted(stretches.itertuples(index=False), key=lambda r: (r.conv is not None, r.conv or "", r.part))
    for conv, parts in groupby(rows, key=lambda r: r.conv):
        parts = list(parts)
        states, _ = cheapest_path([np.reshape(p.costs, (len(STATES), -1)) for p in parts])
        for i, (p, before, after) in enumerate(zip(parts, [0, *states], states)):
            fixed[conv, p.part] = before, after, i, len(parts)

    def render(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place")
        found = []
        conv = part["conv"].astype(object).where(part["conv"].notna(), None)
        number = int(part["part"].iloc[0])
        for key, turns in groupby(zip(conv, part["role"], part["text"]), key=lambda r: r[0]):
            turns = list(turns)
            begin, end, piece, pieces = fixed.get((key, number), (0, None, 0, 1))
            states, cost = cheapest_path(steps_of(r for _, r, _ in turns), begin, end)
            written, roles = [], []
            for before, now, (_, _, text) in zip([begin, *states], states, turns):
                if rules.merges(STATES[before], STATES[now]):
                    written += [rules.between, text]
                    continue
                added = rules.insertions(STATES[before], STATES[now])
                written += [rules.end] if before else []
                written += [rules.begin.format(role=r) + rules.end for r in added]
                written += [rules.begin.format(role=STATES[now]), text]
                roles += [*added, STATES[now]]
            written += [rules.end] if piece == pieces - 1 else []
            found.append((key, piece, pieces, "".join(written), roles, cost))
        return pd.DataFrame(found, columns=["conv_id", "piece", "pieces", "text", "roles", "cost"])

    schema = "conv_id string, piece int, pieces int, text string, roles array<string>, cost double"
    texts = placed.groupBy("part").applyInPandas(render, schema)
    return texts.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
