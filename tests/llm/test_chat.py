import itertools
import random

import pytest

from attrition.llm.chat import STATES, ChatRules, cheapest_path, format_chats

SCHEMA = "conv_id long, turn long, role string, text string, part int"


def test_path_is_as_cheap_as_any():
    rules = ChatRules()
    for roles in itertools.product(["system", "user", "assistant", "tool"], repeat=4):
        steps = [rules.step_costs(r if r in STATES else None) for r in roles]
        cheapest = min(
            sum(step[a, b] for step, a, b in zip(steps, (0, *path), path)) for path in itertools.product(range(4), repeat=4)
        )
        states, cost = cheapest_path(steps)
        assert cost == cheapest == sum(s[a, b] for s, a, b in zip(steps, [0, *states], states))


def test_repairs_and_odd_rows(spark):
    # Turns made up for the test.
    turns = [
        (1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
        (2, 0, "assistant", "first"), (2, 1, "User ", "a"), (2, 2, "user", "b"), (2, 3, "assistant", "c"),
        (3, 0, "human", "who"), (3, 1, None, None),
        (None, None, "user", "no id"), (4, 0, "user", "same"), (4, 0, "user", "same"),
    ]
    rows = {r["conv_id"]: r for r in format_chats(spark.createDataFrame([(*t, 1) for t in turns], SCHEMA)).collect()}
    assert rows[1]["text"] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n" and rows[1]["cost"] == 0
    assert rows[2]["text"] == "<|system|>\nfirst<|end|>\n<|user|>\na\n\nb<|end|>\n<|assistant|>\nc<|end|>\n"
    assert rows[2]["cost"] == 3
    assert rows[3]["roles"] in (["user", "assistant"], ["system", "user"]) and rows[3]["cost"] == 1
    assert rows[None]["text"] == "<|user|>\nno id<|end|>\n"
    assert rows[4]["text"] == "<|user|>\nsame\n\nsame<|end|>\n"


@pytest.mark.parametrize("hot", [0, 1])
def test_a_conversation_over_many_partitions_is_repaired_as_a_whole(spark, hot):
    random.seed(hot)
    long = [(5, i, random.choice(["user", "assistant", "assistant", "system", "tool"]), f"t{i}", 1) for i in range(4000)]
    turns = long + [(i, t, r, "x", 1) for i in range(100, 160) for t, r in enumerate(["user", "assistant"])]
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = format_chats(spark.createDataFrame(turns, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    pieces = sorted((r for r in rows if r["conv_id"] == 5), key=lambda r: r["piece"])
    assert len(pieces) == pieces[0]["pieces"] > 3
    rules = ChatRules()
    _, cost = cheapest_path([rules.step_costs(r if r in STATES else None) for _, _, r, _, _ in long])
    assert sum(p["cost"] for p in pieces) == cost
    roles = sum((p["roles"] for p in pieces), [])
    assert all(b in rules.follows[a] for a, b in zip(["", *roles], roles))
    text = "".join(p["text"] for p in pieces)
    assert text.count("<|end|>") == len(roles) and all(text.index(f"t{i}") < text.index(f"t{i + 1}") for i in range(1000, 1100))


def test_tied_turns_come_out_alike_in_any_order(spark):
    # Turns made up for the test: equal but for what follows their first 64 characters.
    turns = [(1, 0, "user", "z" * 70 + str(i), 1) for i in range(6)]
    texts = {format_chats(spark.createDataFrame(order, SCHEMA).coalesce(1)).first()["text"] for order in (turns, turns[::-1], turns[3:] + turns[:3])}
    assert len(texts) == 1


def _tried_repairs(roles, rules):
    """Cost of the cheapest edits that make ``roles`` legal: every way to relabel, merge and insert, one turn after the other."""
    best = {("",): 0.0}
    for given in roles:
        found = {}
        for (*_, last), cost in best.items():
            for role in STATES[1:]:
                label = 0 if role == given else rules.relabel if given in STATES else rules.unknown
                ways = [(rules.merge, role)] if role == last else []
                ways += [
                    (rules.insert * n, role)
                    for n in range(3)
                    for added in itertools.product(STATES[1:], repeat=n)
                    if all(b in rules.follows[a] for a, b in zip((last, *added), (*added, role)))
                ]
                for way, end in ways:
                    found[(end,)] = min(found.get((end,), 1e9), cost + label + way)
        best = found
    return min(best.values())


def test_costs_are_those_of_actual_edits():
    rules = ChatRules()
    for roles in itertools.product(["system", "user", "assistant", "tool"], repeat=5):
        assert cheapest_path([rules.step_costs(r if r in STATES else None) for r in roles])[1] == _tried_repairs(roles, rules)


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
