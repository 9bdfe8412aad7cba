import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from attrition.llm import gru, lm_scoring
from attrition.sources.tables import read_table


def test_scores_do_not_depend_on_windows_or_lanes():
    rng = np.random.default_rng(0)
    model = gru.new_model(rng.integers(1, 50, 30).astype(float), hidden=5)
    documents = [rng.integers(0, 30, n) for n in (1, 40, 3, 200, 17)]
    together = gru.log_likelihoods(model, documents, lanes=2, window=7)
    alone = [gru.log_likelihoods(model, [d])[0] for d in documents]
    assert np.allclose(together, alone, rtol=1e-4)


def test_one_pass_reads_every_document_whole():
    rng = np.random.default_rng(1)
    documents = [rng.integers(0, 30, n) for n in (1, 0, 90, 3, 200, 17)]
    model = gru.new_model(np.ones(30), hidden=5)
    assert gru.learn(model, documents, 0.01, lanes=2, window=7) == sum(map(len, documents))
    assert np.isfinite(gru.weights(model)).all()


def test_weights_are_learnt_from_all_training_documents(spark):
    # Texts made up for the test: each word tells the next one.
    docs = spark.range(6000).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(id, id + 60), i -> concat('w', i % 12))) as text").repartition(2)
    model, base = lm_scoring.score_documents(docs, F.lit(True), sample=1, updates=1).agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.5 * base


def test_chances_add_up_to_one():
    model = gru.new_model(np.arange(1.0, 12.0), hidden=4)
    chances = gru.log_likelihoods(model, [np.array([s]) for s in range(11)])
    assert math.isclose(np.exp(chances).sum(), 1, rel_tol=1e-4)


def test_counts_and_base_score(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_HEADS", 4)  # so that most words go through the join
    # Texts made up for the test.
    texts = ["a b A\tc", None, "", "d d d e", "É é a", "x " * 3000, "unseen words a", "a b A\tc"]
    docs = spark.createDataFrame([(i if i else None, t, i != 6, "n") for i, t in enumerate(texts)], "doc_id long, text string, training boolean, n string")
    rows = lm_scoring.score_documents(docs, F.col("training"), updates=5).collect()
    split = ["".join(c.lower() if c.isascii() else c for c in t or "").split() + [" "] for t in texts]
    counts = Counter(w for i, t in enumerate(split) if i != 6 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    expected = {
        (i or None, len(t), sum(counts[w] > 0 for w in t), total, round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t), 6))
        for i, t in enumerate(split)
    }
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in rows} == expected
    assert len(rows) == len(texts) and all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)


def test_tables_without_rows_or_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert lm_scoring.score_documents(docs.limit(0), F.lit(True)).count() == 0
    assert [r["n_known"] for r in lm_scoring.score_documents(docs, F.lit(False)).collect()] == [0, 0]


def test_held_out_documents_are_likelier_than_by_counts_alone(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    scored = lm_scoring.score_documents(docs, F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0")
    model, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.97 * base


def test_chances_equal_a_plain_forward_pass():
    rng = np.random.default_rng(2)
    h, model = 4, gru.new_model(rng.integers(1, 50, 11).astype(float), hidden=4)
    model.members += rng.normal(0, 0.3, model.members.shape).astype(np.float32)
    document = rng.integers(0, 11, 40)
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    state, total = np.zeros(h), 0.0
    for before, symbol in zip([model.start, *document], document):
        given = model.inputs[before]
        gates = [sigmoid(sum(state[j] * model.carry[j, i] for j in range(h)) + given[i]) for i in range(2 * h)]
        new = [math.tanh(sum(gates[j] * state[j] * model.fresh[j, i] for j in range(h)) + given[2 * h + i]) for i in range(h)]
        state = np.array([state[i] + gates[h + i] * (new[i] - state[i]) for i in range(h)])
        kind, place = divmod(int(symbol), model.width)
        for odds, chosen in ((model.classes, kind), (model.members[kind], place)):
            odds = [sum(state[j] * odds[j, i] for j in range(h)) + odds[h, i] for i in range(odds.shape[1])]
            total += odds[chosen] - math.log(sum(map(math.exp, odds)))
    assert math.isclose(gru.log_likelihoods(model, [document], window=7)[0], total, rel_tol=1e-4)


def test_gradients_equal_differences_of_the_likelihood():
    rng = np.random.default_rng(3)
    model = gru.new_model(rng.integers(1, 50, 11).astype(float), hidden=4)
    documents = [rng.integers(0, 11, 12) for _ in range(3)]
    symbols = np.stack(documents, axis=1)
    seen = np.vstack([np.full((1, 3), model.start), symbols[:-1]])
    slopes, _ = gru._slopes(model, seen, symbols, np.zeros((3, 4), np.float32))
    loss = lambda: -gru.log_likelihoods(model, documents).sum() / symbols.size
    for name, slope in slopes.items():
        if name == "seen":
            continue
        weights = getattr(model, name)
        for _ in range(12):
            at = tuple(int(rng.integers(n)) for n in weights.shape)
            kept = weights[at]
            weights[at] = kept + 0.05
            above = loss()
            weights[at] = kept - 0.05
            below = loss()
            weights[at] = kept
            assert math.isclose((above - below) / 0.1, slope[at], rel_tol=0.03, abs_tol=2e-4), (name, at)
