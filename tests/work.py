"""Collect Spark stage metrics for a block of code from its event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Stage(NamedTuple):
    """A stage's input, shuffle write and output row counts. Each cached batch counts as one row."""

    read: int
    shuffled: int
    written: int


_COUNTERS = (
    "input.recordsRead",
    "shuffle.write.recordsWritten",
    "output.recordsWritten",
)


@contextmanager
def recorded_stages(spark: SparkSession, folder: Path) -> Iterator[list[Stage]]:
    """Log Spark events to `folder` and yield a list that is filled with stage metrics on exit."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "stages",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    stages: list[Stage] = []
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield stages
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()

    for event in map(json.loads, (folder / "stages").read_text().splitlines()):
        if event["Event"] == "SparkListenerStageCompleted":
            metrics = {
                acc["Name"]: acc["Value"] for acc in event["Stage Info"]["Accumulables"]
            }
            stages.append(
                Stage(
                    *(metrics.get(f"internal.metrics.{name}", 0) for name in _COUNTERS)
                )
            )
