"""Scratch folders on the storage the cluster shares.

Jobs that must round-trip data through files (sinks that are read back, cut
lineage) write below the session's ``spark.checkpoint.dir``, which on a
cluster names a folder every executor can reach.  A fresh sub-folder is taken
for each use, so nothing is ever cleared or overwritten by accident.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tableaudit-")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session that names none gets a temporary folder while its executors run
    in this process (a ``local`` master); on a cluster that folder would be
    invisible to the executors, so the setting is asked for instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = _local_root()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tableaudit/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, store it on shared storage and read it from there.

    Later plans start from the files: nothing is computed twice, and a lost
    executor costs no more than the tasks it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
