"""SparkSession defaults and library configuration."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Approximate row count at which a key is treated as hot and split across tasks.
HOT_KEY_ROWS = "spark.curbflow.hotKeyRows"
# A join side is broadcast only if a count shows that it has at most this many rows.
BROADCAST_ROWS = "spark.curbflow.broadcastRows"
# Rows per task for in-memory processing, and rows per core in a replay.
TASK_ROWS = "spark.curbflow.taskRows"

_DEFAULT_LIMITS = {HOT_KEY_ROWS: 50_000, BROADCAST_ROWS: 200_000, TASK_ROWS: 500_000}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch needs more than the default 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# On a cluster, state can outgrow the heap, and checkpoints should upload only the changelog.
_CLUSTER_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename, and
# Hadoop already checksums every file.
_LOCAL_STREAMING_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. If `master` is omitted, defer to spark-submit."""
    conf = {**_SESSION_DEFAULTS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_streaming_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings that are not already set on the session."""
    defaults = _LOCAL_STREAMING_CONF if is_local(spark) else _CLUSTER_STREAMING_CONF
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def limit(spark: SparkSession, key: str) -> int:
    """Return the row limit configured for `key`, or its default."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to use every core and fit each partition in memory."""
    return max(
        math.ceil(row_count / limit(spark, TASK_ROWS)),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
