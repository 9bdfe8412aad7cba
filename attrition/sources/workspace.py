"""Where jobs write their own tables, models and stream checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor can reach what they
write and a lost executor never takes written work with it.  A job never
picks a machine-local folder by itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``).

    Where that is not set, a folder on the cluster's default file system is
    used.  If that file system is local to each machine, only a session that
    runs on one machine gets a temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    default = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
    if default.getScheme() != "file":
        return f"{default.getHomeDirectory()}/attrition-work"
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return f"{tempfile.gettempdir()}/attrition-work"
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set, and the default file system is not shared by all executors")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
