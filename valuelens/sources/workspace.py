"""Where jobs write intermediate and output tables when no path is given.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
each run in a fresh sub-folder, so no job ever overwrites or deletes another
run's files. On a local session without that setting a private temporary
folder is used instead; a cluster session without it is an error, because a
machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def base_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="valuelens-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables there")


def run_id() -> str:
    """A new run id that sorts by start time."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path ``<base>/valuelens/<name>/<run id>`` (not yet created)."""
    return f"{base_dir(spark)}/valuelens/{name}/{run_id()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def reliable(df):
    """Write ``df`` to the shared checkpoint folder and continue from that copy.

    Used before multi-pass work (model fits, several summaries of one table):
    if an executor is lost, its partitions are re-read from the checkpoint
    instead of being recomputed through the shuffles that produced them.
    """
    base_dir(df.sparkSession)
    return df.checkpoint(eager=True)
