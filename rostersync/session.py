"""Where a job keeps the data it writes between steps.

Everything a job writes (checkpoints, run folders, stream state) goes under the
shared folder the cluster names in ``spark.checkpoint.dir``. Only on a local
master, where there is no cluster to share with, is a fresh temporary folder
taken when that setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_REMOVE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="rostersync-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no earlier run used."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget how it was computed.

    Later reads see exactly the rows written, even if executors are lost and
    the upstream plan would not reproduce the same row order.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, each query's shuffle files go as soon as it has ended.

    For jobs that count in several passes, each written before the next one starts: their peak is one pass.
    """
    before = spark.conf.get(_REMOVE, None)
    spark.conf.set(_REMOVE, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REMOVE)
        else:
            spark.conf.set(_REMOVE, before)
