"""How far the sources of a language differ in the words they use, and which words set each apart.

Whole documents are folded into stripes where they are read: for each language and
term, the number of documents with it and its count in every source.  A task that
holds many stripes passes them on and starts anew; stripes are then merged by
language and term.  A merged stripe holds all that is known of its term, so it gives
its share of every divergence on the spot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.tables import materialize

_HELD_ENTRIES = 500_000
_CELLS = 4_000_000
_ROWS_AT_ONCE = 1_000_000
SCALE = 1_000_000_000

#: Lower-cases A-Z and blanks out every other ASCII character but a-z.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(_LETTERS).split()


def _stripes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stripes of all documents of a task, one row per source in them; their documents are on the first."""
    held: dict[str, dict[bytes, list]] = {}
    entries = 0

    def emptied() -> pd.DataFrame:
        rows = [
            (lang, term, source, 0 if i else documents, n)
            for lang, stripes in held.items()
            for term, (documents, counts) in stripes.items()
            for i, (source, n) in enumerate(counts.items())
        ]
        held.clear()
        return pd.DataFrame(rows, columns=["lang", "term", "source", "documents", "n"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            stripes = held.setdefault(lang, {})
            for term, n in Counter(terms(text)).items():
                stripe = stripes.get(term)
                if stripe is None:
                    stripes[term] = [1, {source: n}]
                    entries += 1
                    continue
                stripe[0] += 1
                counts = stripe[1]
                if source in counts:
                    counts[source] += n
                else:
                    counts[source] = n
                    entries += 1
            if entries > _HELD_ENTRIES:
                yield emptied()
                entries = 0
    yield emptied()


def merged_stripes(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang``, ``term``, ``sources`` and ``counts`` of every term in at least that many documents of its language."""
    parts = docs.mapInPandas(_stripes, "lang string, term binary, source string, documents long, n long")
    merged = (
        parts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("stripe"))
    )
    return merged.where(F.col("documents") >= least_documents).select(
        "lang", F.col("term").cast("string").alias("term"), F.col("stripe.source").alias("sources"), F.col("stripe.n").alias("counts")
    )


def chance(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * count / total), exact for counts and totals below 9e13."""
    whole, rest = np.divmod(count * 100_000, total)
    return 1 + whole * 10_000 + rest * 10_000 // total


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """A term's share of the triangular discrimination between two distributions, rounded down."""
    return (p - q) ** 2 // (p + q)


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of all sources of each language.

    ``docs`` has ``text``, ``lang`` and ``source``; a null in any of them is an empty
    text.  A term counts if at least ``least_documents`` documents of the language
    hold it.  Chances are smoothed by 2 and scaled to whole numbers of a billionth, so
    results don't depend on the order of rows.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``: for the part ``pair`` the divergence from every
    other source of the language, for ``term`` the ``top`` terms that the source uses
    more than the language as a whole.  A source without terms is compared as well; a
    language without counted terms gives divergences of 0.

    Sizes of all sources are sent to every task: with s sources in a language, the
    result has s * (s - 1) rows, so this list is about the square root of it.
    """
    slim = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    stripes = materialize(merged_stripes(slim.withColumn("text", F.col("text").cast("binary")), least_documents), "stripes")
    sums = (
        stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e"))
        .groupBy("lang", F.col("e.sources").alias("source"))
        .agg(F.sum("e.counts").alias("n"))
    )
    groups = slim.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(stripes.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
    groups = materialize(groups.na.fill(0, ["n", "terms"]), "sources")
    sizes = {lang: rows.sort_values("source") for lang, rows in groups.toPandas().groupby("lang")}
    shared = docs.sparkSession.sparkContext.broadcast(
        {lang: (rows["source"].to_numpy(object), rows["n"].to_numpy(np.int64), int(rows["terms"].iloc[0])) for lang, rows in sizes.items()}
    )

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                names, totals, kept = shared.value[lang]
                step = max(1, _CELLS // len(names))
                for at in range(0, len(rows), step):
                    yield from _shares(lang, rows.iloc[at : at + step], names, totals, kept, top)

    nothing = groups.select("lang", F.col("source").alias("item")).join(groups.select("lang", "source"), "lang").where("source <> item")
    nothing = nothing.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    shares = stripes.mapInPandas(emit, "lang string, source string, part string, item string, value long").unionAll(nothing)
    values = shares.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def _shares(lang: str, rows: pd.DataFrame, names: np.ndarray, totals: np.ndarray, kept: int, top: int) -> Iterator[pd.DataFrame]:
    """What some merged stripes of a language add to each pair of sources, and the best terms among them of each source."""
    number = {name: i for i, name in enumerate(names)}
    sizes = rows["sources"].map(len).to_numpy()
    term = np.repeat(np.arange(len(rows)), sizes)
    source = np.array([number[s] for held in rows["sources"] for s in held], np.int64)
    counts = np.zeros((len(rows), len(names)), np.int64)
    counts[term, source] = np.concatenate(rows["counts"].to_list())
    p = chance(counts + 2, totals + 2 * kept)

    words = rows["term"].to_numpy(object)
    q = chance(counts.sum(axis=1) + 2, totals.sum() + 2 * kept)
    more = p[term, source] > q[term]
    term, source = term[more], source[more]
    value = difference(p[term, source], q[term])
    by_word = np.empty(len(words), np.int64)
    by_word[sorted(range(len(words)), key=lambda i: words[i].encode())] = np.arange(len(words))
    order = np.lexsort((by_word[term], -value, source))
    first = np.searchsorted(source[order], source[order])
    best = order[np.arange(len(order)) - first < top]
    yield pd.DataFrame({"lang": lang, "source": names[source[best]], "part": "term", "item": words[term[best]], "value": value[best]})

    held, size = [], 0
    for i in range(len(names)):
        added = difference(p[:, i : i + 1], p).sum(axis=0)
        others = np.arange(len(names)) != i
        held.append(pd.DataFrame({"lang": lang, "source": names[i], "part": "pair", "item": names[others], "value": added[others]}))
        size += len(names)
        if size > _ROWS_AT_ONCE:
            yield pd.concat(held)
            held, size = [], 0
    if held:
        yield pd.concat(held)
