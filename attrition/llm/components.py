"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats, loops
    and nulls do not matter.  Returns ``node`` and ``root``, the smallest node
    of its component; a node without links to others is not listed.

    Large-star and small-star steps alternate until the links no longer
    change: each step hangs a node's neighbours onto the smallest of them, so
    the number of links never grows and the depth shrinks fast.  Every step is
    written to the work folder; its joins read plain tables, which lets Spark
    split the partition of a node with very many neighbours.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = _digest(edges)
    while seen[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(_hang(both, both.where("b > a")), "links")
        edges = materialize(
            _hang(large, large).unionAll(large.groupBy("a").agg(F.min("b").alias("b"))).distinct(), "links"
        )
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Links from each ``b`` of ``moved`` to the smallest neighbour of its ``a`` (``a`` itself included)."""
    lowest = materialize(
        neighbours.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("at"), F.least("a", "low").alias("low")),
        "lowest",
    )
    return (
        moved.join(lowest, moved["a"] == lowest["at"])
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .where("a <> b")
        .distinct()
    )


def _digest(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]
