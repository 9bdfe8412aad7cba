import hashlib
import random

from attrition.llm.periodic_runs import collapse, runs
from attrition.llm.queries import summarise_runs


def _slow_runs(words):
    """Every maximal stretch that keeps a period, tried one period after the other."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - begin
            whole = any(s <= begin and begin + length <= s + n and period % p == 0 for s, n, p in found)
            if length >= max(24, 3 * period) and not whole:
                found.append((begin, length, period))
            begin = max(end, begin + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _drawn(count):
    random.seed(6)
    for _ in range(count):
        kinds, words = random.choice([1, 2, 3, 5, 30]), []
        while len(words) < random.choice([20, 60, 200, 400]):
            unit = [b"%d" % random.randrange(kinds) for _ in range(random.choice([1, 2, 3, 7, 12, 20]))]
            words += (unit * random.choice([1, 2, 3, 4, 9, 30]))[: random.randrange(1, 200)]
        yield words


def test_all_runs_are_found():
    total = 0
    for words in _drawn(600):
        expected = _slow_runs(words)
        assert runs(words) == expected
        total += len(expected)
    assert total > 300


def test_shortest_runs_count():
    assert runs([b"a"] * 23) == [] and runs([b"a"] * 24) == [(0, 24, 1)]
    unit = [b"%d" % i for i in range(9)]
    assert runs(unit * 3) == [(0, 27, 9)] and runs((unit * 3)[:-1]) == []


def test_digests_follow_from_the_runs(spark):
    texts = {i: b" ".join(w).decode() for i, w in enumerate(_drawn(60))}
    texts |= {100: "", 101: None, 102: " \t\n", 103: "é " * 40, 104: " ".join(["a b"] * 20 + ["c"] + ["d e"] * 20)}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()] * 2, "doc_id long, text string, runs int").repartition(3)
    rows = summarise_runs(docs).collect()
    assert len(rows) == 2 * len(texts)
    digest = lambda b: hashlib.sha256(b).hexdigest()
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        found = _slow_runs(words)
        assert row["n_runs"] == len(found)
        assert row["runs_sha256"] == digest(b"".join(b"%d,%d,%d\n" % r for r in found))
        assert row["collapsed_sha256"] == digest(b" ".join(collapse(words, found)))
        best = min(found, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if found else None)


def test_only_the_first_period_is_left():
    words = b"x a b a b a b y".split()
    assert collapse(words, [(1, 6, 2)]) == b"x a b y".split()
