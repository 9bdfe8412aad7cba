"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, and its result is written
as a table before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.llm import queries
from attrition.llm.tables import materialize
from attrition.sources.tables import read_table

STAGES = [
    ("quality classifier", queries.keep_good),
    ("near-duplicate removal", queries.keep_one_of_near_duplicates),
    ("source mixing", queries.keep_mixed),
    ("sequence packing", queries.keep_packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
