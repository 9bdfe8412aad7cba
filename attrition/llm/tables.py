"""Small helpers shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.sources.workspace import fresh_dir

#: Words are runs of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Later steps then read finished files instead of recomputing the plan,
    whichever executors are lost in between.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fold(key: Column, folds: int) -> Column:
    """Hold-out fold of a row: CRC-32 of its key as text, modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")
