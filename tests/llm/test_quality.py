import random

import numpy as np

from attrition.llm import quality
from attrition.llm.tables import fold
from attrition.sources.tables import read_table


def test_linear_time_form_equals_all_pairs():
    random = np.random.default_rng(0)
    index, value = np.array([3, 9, 11, 40]), random.normal(size=4)
    model = quality.FactorisationMachine(0.3, random.normal(size=50), random.normal(size=(50, 4)))
    pairs = sum(
        model.vectors[index[i]] @ model.vectors[index[j]] * value[i] * value[j] for i in range(4) for j in range(i)
    )
    expected = 0.3 + model.weights[index] @ value + pairs
    assert np.isclose(model.margin(index, value, np.zeros(1, np.int64))[0], expected)


def test_held_out_documents_are_told_apart(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = quality.train_quality_model(docs, labels.where(fold(labels["doc_id"], 5) != 0))
    scored = docs.join(labels.where(fold(labels["doc_id"], 5) == 0), "doc_id").withColumn("score", quality.quality_score(docs, model))
    rows = scored.select("score", "quality").toPandas()
    good, bad = rows[rows.quality == 1].score.to_numpy(), rows[rows.quality == 0].score.to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.97
    assert (good >= 0.3).mean() > 0.97 and (bad < 0.3).mean() > 0.8


def test_odd_rows_get_a_score(spark):
    random.seed(0)
    texts = [None, "", " \n", "!!!", "x " * 50_000] + [" ".join(random.choices("abcdefgh", k=20)) for _ in range(20)]
    docs = spark.createDataFrame([(i if i % 9 else None, t, None if i % 2 else i, "s") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, score string")
    labels = spark.createDataFrame([(i, q) for i in range(25) for q in (i % 2, None)] + [(None, 1)], "doc_id long, quality int")
    for used in (labels, labels.limit(0)):
        model = quality.train_quality_model(docs, used)
        scores = [r[0] for r in docs.select(quality.quality_score(docs, model)).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
