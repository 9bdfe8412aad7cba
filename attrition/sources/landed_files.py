"""Which files of a table have landed since a job last read it.

A job that keeps a summary of a growing table remembers the files it has
merged, by path, time of change and length.  A later run compares that list
with the folder's listing, so a run without new files opens no data file.
The list is written after the merge: a run that breaks off in between merges
the same files again, which must change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SCHEMA = "path string, modificationTime timestamp, length long"
_COLUMNS = ["path", "modificationTime", "length"]


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Path, time of change and length of every data file under ``source``; their content is not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).select(*_COLUMNS)


class MergedFiles:
    """The files of ``source`` that the job keeping its results in ``state`` has merged."""

    def __init__(self, spark: SparkSession, source: str, state: str):
        self.spark, self.source = spark, source
        self.folder = f"{state.rstrip('/')}/merged-files"
        self.landed = list_files(spark, source)
        self.merged = self._read()
        self.new = self.landed if self.merged is None else self.landed.join(self.merged, _COLUMNS, "left_anti")

    def _read(self) -> DataFrame | None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return None
        return self.spark.read.schema(_SCHEMA).parquet(self.folder)

    def any_new(self) -> bool:
        return self.merged is None or not self.new.isEmpty()

    def read_new(self, whole: DataFrame) -> DataFrame:
        """The rows of the new files only; ``whole`` is the table read from ``source``."""
        if self.merged is None:
            return whole
        paths = [r["path"] for r in self.new.select("path").collect()]
        if len(paths) == self.landed.count():
            return whole
        return self.spark.read.schema(whole.schema).option("basePath", self.source).parquet(*paths)

    def remember(self) -> None:
        """Add the new files to the list, once they are merged."""
        self.new.coalesce(1).write.mode("append").parquet(self.folder)
