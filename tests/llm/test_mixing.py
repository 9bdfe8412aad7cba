from collections import defaultdict

import pytest

from attrition.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, plan int"


def slow_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    # Share the budget by weight; cap what is above; share the excess again.
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not over:
            target |= {s: left * weight[s] / total for s in open_}
            break
        for s in over:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in over)
        open_ -= set(over)
    return target


def made_up_documents():
    rows = [(i, "big", "w " * (i % 7), "x", 1) for i in range(3000)]
    rows += [(10_000 + i, s, "one two\nthree", "x", 1) for s in (None, "", "é", "Z", "a") for i in range(300)]
    return rows + [(None, "a", None, None, None), (1, "big", "w " * 5000, "x", 1), (3, "empty", "", "x", 1)] + [(77, "a", "same row", "x", 1)] * 3


def test_each_source_comes_near_its_target(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    rows = mixing.mix_sizes(docs).collect()
    assert len(rows) == docs.count()
    sizes, longest = defaultdict(int), defaultdict(int)
    for _, source, text, *_ in made_up_documents():
        sizes[source] += len((text or "").split())
        longest[source] = max(longest[source], len((text or "").split()))
    targets = slow_targets(sizes)
    assert {(r["source_size"], round(r["target"], 6)) for r in rows} == {(sizes[s], round(float(targets[s]), 6)) for s in sizes}
    taken = defaultdict(int)
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source_size"], round(r["target"], 6)] += r["taken"]
    for source, size in sizes.items():
        same = [s for s in sizes if (sizes[s], round(targets[s], 6)) == (size, round(targets[source], 6))]
        assert abs(taken[size, round(float(targets[source]), 6)] - len(same) * targets[source]) <= len(same) * max(9, longest[source])


def test_reruns_agree_and_rows_repeat_as_often_as_taken(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    first = sorted(map(str, mixing.mix_sizes(docs).collect()))
    assert first == sorted(map(str, mixing.mix_sizes(docs.repartition(5)).collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r["text"] or "").split()) for r in mixed.collect())
    assert words == sum(r["taken"] for r in mixing.mix_sizes(docs).collect())


@pytest.mark.parametrize("rows", [[], [(1, None, None, "x", 1)], [(1, "a", "", "x", 1), (2, None, "", "x", 1)]])
def test_tables_without_words(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [(r["size"], r["taken"]) for r in mixing.mix_sizes(docs).collect()] == [(0, 0)] * len(rows)
    mixing.mix(docs).collect()
