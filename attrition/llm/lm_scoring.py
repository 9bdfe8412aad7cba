"""Log-likelihood of whole documents under a language model of the corpus.

Word counts are taken over all training documents.  The most frequent words
are symbols of a recurrent model; any other word is the symbol "rare" and then
one of the rare words, by its count.  Words that make up at least one in
``_HEADS`` training tokens can be at most ``_HEADS``, so their counts are
broadcast; the few tokens of all other words are joined with the count table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.llm import gru
from attrition.llm.tables import materialize

_HEADS = 200_000
_COUNTED_WORDS = 300_000
_TEXTS_AT_ONCE = 1024
_ROUNDS = 3
_BLOCKS = 32
_RARE, _END = 0, 1
END_WORD = b" "  # no word contains a blank


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a UTF-8 text."""
    return (text or b"").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (UTF-8 bytes) and ``n``, its count over all rows of ``text`` (binary), one end for each text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words(text))
                if len(held) > _COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(held.keys()), "n": list(held.values())})
                    held = Counter()
            held[END_WORD] += len(batch)
        yield pd.DataFrame({"word": list(held.keys()), "n": list(held.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _numbered(tokens: list[bytes], symbols: dict[bytes, int]) -> np.ndarray:
    """Symbols of the words of a text and of its end."""
    found = np.fromiter(map(symbols.get, tokens, repeat(_RARE)), np.int64, len(tokens))
    return np.append(found, _END)


def _sample(texts: DataFrame, symbols: dict[bytes, int], documents: int) -> list[np.ndarray]:
    """Symbols of at most ``documents`` texts, chosen by a hash of their id and text."""
    hashed = texts.select("text", F.xxhash64("doc_id", "text").alias("hash"))
    last = hashed.select("hash").orderBy("hash").limit(documents).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(last)).limit(documents).collect()
    return [_numbered(words(r["text"]), symbols) for r in sorted(chosen, key=lambda r: r["hash"])]


def _learn(texts: DataFrame, model: gru.GruModel, symbols: dict[bytes, int], rate: float) -> gru.GruModel:
    """The model after one pass over all ``texts``: each task learns from its own rows, and the weights are averaged by their symbols."""
    shared = texts.sparkSession.sparkContext.broadcast((model, symbols))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, symbols = shared.value
        mine = gru.with_weights(model, gru.weights(model))
        n = gru.learn(mine, (_numbered(words(t), symbols) for batch in batches for t in batch["text"]), rate)
        if n:
            blocks = np.array_split(gru.weights(mine).astype(np.float64) * n, _BLOCKS)
            yield pd.DataFrame({"block": np.arange(_BLOCKS, dtype=np.int32), "total": blocks, "n": n})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for batch in batches:
            for block, total, n in zip(batch["block"], batch["total"], batch["n"]):
                before = sums.get(block, (0.0, 0))
                sums[block] = (before[0] + total, before[1] + n)
        yield pd.DataFrame([(block, total, n) for block, (total, n) in sums.items()], columns=["block", "total", "n"])

    schema = "block int, total array<double>, n long"
    sums = texts.select("text").mapInPandas(fit, schema).repartition(_BLOCKS, "block").mapInPandas(add, schema).toPandas()
    if not len(sums):
        return model
    sums = sums.sort_values("block")
    return gru.with_weights(model, np.concatenate(sums["total"].to_list()) / sums["n"].iloc[0])


def score_documents(
    docs: DataFrame, is_training: Column, symbols: int = 2048, sample: int = 2000, updates: int = 600, rate: float = 0.02
) -> DataFrame:
    """Score every whole text of ``docs``; a null text is empty.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training documents), ``train_tokens``, ``base_score`` (log10
    probability by word counts plus one) and ``score`` (log10 probability by the
    recurrent model).  Counts come from all rows where ``is_training`` holds.  The
    recurrent weights start from a fit on at most ``sample`` of these, and then learn
    from every one of them, a share of the rows in each round.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), is_training.alias("training"))
    training = texts.where("training")
    counts = materialize(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    heads = counts.where((F.col("n") * _HEADS >= total) & (F.col("word") != END_WORD)).orderBy(F.desc("n"), "word").toPandas()
    known = dict(zip(map(bytes, heads["word"]), heads["n"].tolist()))
    numbers = {w: i + 2 for i, w in enumerate(list(known)[: symbols - 2])}
    ends = training.count()
    frequent = sum(known[w] for w in numbers) + ends
    frequency = np.array([total - frequent, ends, *(known[w] for w in numbers)], np.float64)
    model = gru.train(gru.new_model(frequency), _sample(training, numbers, sample), updates=updates, rate=rate)
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_ROUNDS))
    for i in range(_ROUNDS):
        model = _learn(training.where(share == i), model, numbers, 0.3 * rate * (1 - i / _ROUNDS))
    # All rare words, each counted once more, and one place for words never seen.
    rare = math.log10(total - frequent + max(0, distinct - len(numbers) - (ends > 0)) + 1)
    every = math.log10(total + distinct + 1)
    # Place 0 stands for all words that are not known here.
    places = {w: i + 1 for i, w in enumerate(known)}
    numbered = np.array([_RARE, *(numbers.get(w, _RARE) for w in known)])
    word_logs = np.log10(np.array([0, *known.values()], np.float64) + 1)
    shared = docs.sparkSession.sparkContext.broadcast((model, places, numbered, word_logs))
    end_log = math.log10(ends + 1)

    @F.pandas_udf("n long, tail array<binary>, logs double, rare_logs double, n_rare long, model double")
    def score(column: pd.Series) -> pd.DataFrame:
        model, known, numbered, word_logs = shared.value
        out = []
        for at in range(0, len(column), _TEXTS_AT_ONCE):
            rows, sequences = [], []
            for text in column.iloc[at : at + _TEXTS_AT_ONCE]:
                tokens = words(text)
                found = np.fromiter(map(known.get, tokens, repeat(0)), np.int64, len(tokens))
                symbols, logs = numbered[found], word_logs[found]
                is_rare = symbols == _RARE
                tail = [tokens[i] for i in np.flatnonzero(found == 0)]
                sequences.append(np.append(symbols, _END))
                rows.append((len(tokens) + 1, tail, logs.sum() + end_log, logs[is_rare].sum(), int(is_rare.sum())))
            chances = gru.log_likelihoods(model, sequences) / math.log(10)
            out += [(*r, c) for r, c in zip(rows, chances)]
        return pd.DataFrame(out, columns=["n", "tail", "logs", "rare_logs", "n_rare", "model"])

    scored = materialize(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", score("text").alias("s")).select("row", "doc_id", "s.*"),
        "scores",
    )
    # A word's count adds the same to both scores; words never seen in training add log10(1).
    tail = scored.select("row", F.explode("tail").alias("word"))
    joined = tail.join(counts, "word").groupBy("row").agg(F.count("*").alias("n_tail"), F.sum(F.log10(F.col("n") + 1)).alias("tail_logs"))
    tail_logs = F.coalesce("tail_logs", F.lit(0.0))
    n_known = F.col("n") - F.size("tail") + F.coalesce("n_tail", F.lit(0)) - (0 if ends else 1)
    return scored.join(joined, "row", "left").select(
        "doc_id",
        F.col("n").alias("n_tokens"),
        n_known.cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + tail_logs - F.col("n") * every).alias("base_score"),
        (F.col("model") + F.col("rare_logs") + tail_logs - F.col("n_rare") * rare).alias("score"),
    )
