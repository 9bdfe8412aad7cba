import os
import random

import duckdb
import numpy as np

from attrition.llm import divergence
from attrition.llm.divergence_sql import SOURCE_DIVERGENCE_SQL
from tests import support


def _view(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return con


def test_sources_compare_as_in_sql(spark, odd, monkeypatch):
    # The small limits make tasks pass stripes on and cut blocks many times.
    monkeypatch.setattr(divergence, "_HELD_ENTRIES", 2000)
    monkeypatch.setattr(divergence, "_CELLS", 3000)
    monkeypatch.setattr(divergence, "_ROWS_AT_ONCE", 100)
    docs = spark.read.parquet(f"{odd}/documents.parquet").repartition(5)
    support.assert_same_rows(divergence.source_divergence(docs), _view(os.path.join(odd, "documents.parquet")), SOURCE_DIVERGENCE_SQL)


def test_odd_rows_have_a_defined_result(spark, tmp_path):
    # Documents made up for the test.
    random.seed(8)
    words = ["alpha", "Béta", "it's", "x1y", "ÉTÉ", "zz"]
    rows = [(random.choice(["en", None]), random.choice(["s", "t", None]), " ".join(random.choices(words, k=random.randint(0, 9))), 0) for _ in range(300)]
    rows += [("de", "s", None, 1), ("de", "t", "", 1), ("fr", "only", "mot", 1)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, value long")
    docs.write.parquet(str(tmp_path / "documents"))
    found = divergence.source_divergence(docs)
    support.assert_same_rows(found, _view(tmp_path / "documents" / "*.parquet"), SOURCE_DIVERGENCE_SQL)
    assert [(r["source"], r["item"], r["value"]) for r in found.where("lang = 'de'").orderBy("source").collect()] == [("s", "t", 0), ("t", "s", 0)]
    assert found.where("lang = 'fr'").count() == 0
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_chances_are_exact():
    random.seed(9)
    totals = [random.randint(1, 9 * 10**13) for _ in range(2000)]
    counts = [random.randint(0, t) for t in totals]
    expected = [1 + 10**9 * c // t for c, t in zip(counts, totals)]
    assert divergence.chance(np.array(counts), np.array(totals)).tolist() == expected
