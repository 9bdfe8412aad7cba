"""The chained pipeline, its stages and the jobs over a folder of tables, on odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from attrition.llm import gru, queries
from attrition.llm.tables import fold
from tests import support

ODD = [(None, None, None, None, None), (1, "", "en", "s", 0), (2, None, "xx", None, 0), (3, "same text " * 40, "en", "s", 5), (3, "same text " * 40, "en", "s", 5)]


@pytest.fixture(scope="module")
def small():
    """A folder with the smallest documents and labels."""
    return support.dataset("sf0.001")


def _with_clashes(docs):
    """The same documents with columns named like those the stages work with."""
    names = ["size", "hash", "part", "place", "length", "start", "score", "fingerprint", "component_id", "node", "target", "rank", "label", "features"]
    return docs.select("*", *(F.lit("clash").alias(n) for n in names))


def test_all_documents_of_the_mix_are_packed(spark, small):
    packed = corpus_pipeline.run(spark, small)
    rows = packed.collect()
    ids = {r["doc_id"] for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    assert rows and {r["doc_id"] for r in rows} <= ids
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_empty_tables_and_clashing_names(spark, small, name, stage):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = _with_clashes(docs.unionByName(spark.createDataFrame(ODD, docs.schema)))
    kept = stage(spark, odd, small)
    last = name == corpus_pipeline.STAGES[-1][0]
    assert kept.count() > 0 and (last or kept.columns == odd.columns)
    assert stage(spark, odd.limit(0), small).count() == 0


def test_poor_held_out_documents_are_told_apart(spark, sf001):
    scored = queries.score_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    good, poor = ([r["predicted"] for r in scored if r["quality"] == q] for q in (1, 0))
    assert len(poor) > 5 and np.mean(good) > 0.95 and np.mean(poor) < 0.1
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0.15 < docs.where(fold(F.col("doc_id"), 5) == 0).count() / docs.count() < 0.25


def _slow_score(model, symbols):
    """One document's log-probability, one symbol and one number at a time."""
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    state, before, total = np.zeros(len(model.carry)), model.start, 0.0
    h = len(state)
    for symbol in symbols:
        given = model.inputs[before].astype(float)
        gates = sigmoid(state @ model.carry + given[: 2 * h])
        content = np.tanh((gates[:h] * state) @ model.fresh + given[2 * h :])
        state = state + gates[h:] * (content - state)
        kind, place = divmod(symbol, model.width)
        for weights, chosen in ((model.classes, kind), (model.members[kind], place)):
            odds = state @ weights[:-1] + weights[-1]
            total += odds[chosen] - np.log(np.exp(odds).sum())
        before = symbol
    return total


def test_a_document_scores_as_word_by_word():
    random.seed(4)
    texts = [np.array([random.randrange(50) for _ in range(random.choice([1, 5, 40, 200]))]) for _ in range(30)]
    model = gru.train(gru.new_model(np.ones(50)), texts, updates=30)
    expected = [_slow_score(model, t.tolist()) for t in texts]
    assert gru.log_likelihoods(model, texts, lanes=7) == pytest.approx(expected, rel=1e-4)


def test_slopes_are_those_of_the_likelihood():
    random.seed(5)
    model = gru.new_model(np.ones(20), hidden=4)
    for name in ("inputs", "carry", "fresh", "classes", "members"):
        setattr(model, name, getattr(model, name).astype(np.float32))
    text = np.array([random.randrange(20) for _ in range(12)])
    seen, symbols = np.array([model.start, *text[:-1]])[:, None], text[:, None]
    slopes, _ = gru._slopes(model, seen, symbols, np.zeros((1, 4), np.float32))
    for name in ("inputs", "carry", "fresh", "classes", "members"):
        weights, slope = getattr(model, name), slopes[name]
        for at in np.argsort(-np.abs(slope), axis=None)[:5]:
            place = np.unravel_index(at, slope.shape)
            old, values = weights[place], []
            for step in (0.01, -0.01):
                weights[place] = old + step
                values.append(-_slow_score(model, text.tolist()) / len(text))
            weights[place] = old
            assert (values[0] - values[1]) / 0.02 == pytest.approx(slope[place], rel=0.02, abs=2e-4)


@pytest.mark.parametrize(
    "job", [queries.format_conversations, queries.write_token_matrices, queries.find_license_notices, queries.near_duplicates, queries.mix_sources, queries.encode_bytes]
)
def test_jobs_take_tables_with_odd_rows(spark, odd, job):
    assert job(spark, odd).count() > 0
