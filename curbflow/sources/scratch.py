"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbflow.session import TASK_ROWS, is_local, limit, overridden
from curbflow.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Only local sessions may fall back to a temporary directory, which is deleted at process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="curbflow-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/curbflow/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet table, at a scratch path by default, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_file_coalescing(
    materializer: Materializer, expected_rows: int, shuffle: bool = True
) -> Materializer:
    """Wrap `materializer` to avoid writing one small file per task for narrow tables.

    With `shuffle=False`, coalescing reduces the parallelism of the entire final stage, so that
    stage should be cheap.
    """

    def materialize_compacted(rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        min_files = math.ceil(expected_rows / limit(spark, TASK_ROWS))
        num_files = max(min_files, spark.sparkContext.defaultParallelism)
        return materializer(
            rows.repartition(num_files) if shuffle else rows.coalesce(num_files)
        )

    return materialize_compacted


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a materializer that writes intermediate Parquet tables, which are deleted on exit."""
    parent, _, name = new_scratch_path(spark, label).rpartition("/")
    folder = Folder(spark, parent)
    folder.create(name)
    try:
        yield lambda rows: stored(rows, f"{parent}/{name}/{uuid.uuid4().hex}")
    finally:
        folder.withdraw(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
