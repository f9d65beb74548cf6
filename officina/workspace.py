"""Where jobs put the tables they write.

Jobs write under the shared folder named by ``spark.checkpoint.dir`` so
every executor can read what another wrote and lineage can be cut by
re-reading a written table. On a local master without that setting a fresh
temporary folder is set as the checkpoint folder; on a cluster the setting is
required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="officina-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing in it exists yet."""
    return run_path(f"{shared_dir(spark)}/officina", job)


def run_path(folder: str, name: str) -> str:
    """A path in ``folder`` that no other run uses."""
    return f"{folder}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns it with its
    lineage cut, so several passes over it (model fits) neither recompute
    the upstream plan nor depend on lost executors' memory."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
