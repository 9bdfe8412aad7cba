"""Keyed summary tables kept current by merging, with a ledger of what was merged.

A table is a folder of numbered versions.  Each version holds the whole
table and the ledger of every input unit (a month, a micro-batch, ...)
merged into it.  A merge reads the latest version, skips units already in
its ledger, and writes the next version; the ledger is written last, so a
version without one is incomplete and ignored.  Merging a unit twice
therefore changes nothing, and a restarted job resumes after the last
version it completed.  Paths go through Hadoop's FileSystem API, so the
same code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


@dataclass
class Version:
    number: int
    table: DataFrame
    ledger: DataFrame


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _complete_versions(spark: SparkSession, path: str) -> list[int]:
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(_PREFIX):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "ledger/_SUCCESS")
        if fs.exists(marker):
            out.append(int(name[len(_PREFIX) :]))
    return sorted(out)


def version_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{number:08d}"


def latest(spark: SparkSession, path: str, before: int | None = None) -> Version | None:
    """The newest complete version (below ``before`` if given), or None for a table never written."""
    versions = [v for v in _complete_versions(spark, path) if before is None or v < before]
    if not versions:
        return None
    n = versions[-1]
    base = version_path(path, n)
    return Version(n, spark.read.parquet(f"{base}/table"), spark.read.parquet(f"{base}/ledger"))


def drop_version(spark: SparkSession, path: str, number: int) -> None:
    """Delete one version folder; callers drop only versions they wrote in the same run."""
    fs, p = _fs(spark, version_path(path, number))
    if fs.exists(p):
        fs.delete(p, True)


class RunRetention:
    """Keeps the last ``keep`` versions written by this run and drops older ones it wrote.

    Versions written by earlier runs, or by anyone else, are never touched.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark, self.path, self.keep = spark, path, max(keep, 2)
        self.written: list[int] = []

    def committed(self, number: int) -> None:
        if number not in self.written:
            self.written.append(number)
        while len(self.written) > self.keep:
            drop_version(self.spark, self.path, self.written.pop(0))


def commit(path: str, number: int, table: DataFrame, ledger: DataFrame) -> None:
    """Write version ``number``: the table first, the ledger last."""
    base = version_path(path, number)
    table.write.mode("overwrite").parquet(f"{base}/table")
    ledger.write.mode("overwrite").parquet(f"{base}/ledger")
