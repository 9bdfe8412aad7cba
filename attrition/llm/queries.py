"""The jobs of this package over a folder of tables: each takes ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import (
    byte_bpe,
    chat,
    divergence,
    inner_products,
    licenses,
    lm_scoring,
    mixing,
    packing,
    periodic_runs,
    quality,
    simhash,
    token_matrices,
)
from attrition.llm.tables import fold
from attrition.llm.tokens import read_definition
from attrition.sources.tables import read_table

KEEP_SCORE = 0.3


def _word_tokenizer() -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _quality_model(docs: DataFrame, spark: SparkSession, base_dir: str) -> quality.FactorisationMachine:
    labels = read_table(spark, base_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return quality.train_quality_model(docs, labels)


def format_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation with legal roles, as text for a chat model."""
    return chat.format_chats(read_table(spark, base_dir, "conversations"))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, from 0 to 1; a fifth of the labels is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    score = quality.quality_score(docs, _quality_model(docs, spark, base_dir))
    return docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )


def write_token_matrices(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as matrices of token ids, 4096 a row."""
    return token_matrices.token_matrices(read_table(spark, base_dir, "documents"), _word_tokenizer())


def find_license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.license_notices(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def largest_embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly the 5 embeddings with the largest integer inner product with every fiftieth."""
    return inner_products.largest_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def score_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the documents is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = lm_scoring.score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words a weighted mix of all sources takes of every document."""
    return mixing.mix_sizes(read_table(spark, base_dir, "documents"))


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 ids."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), _word_tokenizer())


def encode_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to, as digests."""
    encoder = byte_bpe.ByteBpe(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    ids = byte_bpe.token_ids(spark, F.col("text"), encoder)
    encoded = read_table(spark, base_dir, "documents").select("doc_id", ids.alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.token_text(spark, F.col("ids"), encoder))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compare_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.source_divergence(read_table(spark, base_dir, "documents"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Number of repeating runs of every document, the one with the most periods, and digests of all runs and of what is left."""
    found = periodic_runs.periodic_runs(docs)
    more = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    by_periods = F.array_sort(
        "runs",
        lambda a, b: F.when(more(a, b) != 0, F.signum(more(a, b)))
        .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
        .otherwise(F.signum(a["period"] - b["period"]))
        .cast("int"),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", F.get(by_periods, F.lit(0))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the quality model accepts."""
    return docs.where(quality.quality_score(docs, _quality_model(docs, spark, base_dir)) >= KEEP_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def keep_mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The weighted mix; a document taken twice comes twice."""
    return mixing.mix(docs)


def keep_packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack_documents(docs, _word_tokenizer())
