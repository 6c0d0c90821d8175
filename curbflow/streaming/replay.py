"""Replay historical data through streaming jobs to reproduce their output."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curbflow.operators.skew import RangeSlices
from curbflow.session import TASK_ROWS, limit, overridden, get_target_parallelism
from curbflow.sources.feeds import Feed
from curbflow.sources.folders import Folder
from curbflow.sources.scratch import new_scratch_path
from curbflow.sources.tables import Table
from curbflow.streaming.job import Job

BY_EVENT_TIME = "unix_micros(event_time)"
BY_MESSAGE_TIME = "unix_micros(msg_time)"

# Every state partition writes files in every micro-batch, however few rows it has.
_MIN_ROWS_PER_CORE = 25_000

_WORK_DIR = "work"


class Replay:
    """Feeds tables to jobs as a series of file deliveries, resuming the jobs after each one.

    Deliveries are split at quantiles of `position`, an integer expression over `df`. There are
    enough of them for each to fit in one wave of tasks, and at least `deliveries`.
    """

    def __init__(
        self, df: DataFrame, position: str = BY_EVENT_TIME, deliveries: int = 2
    ) -> None:
        self.spark = spark = df.sparkSession
        self._position = position
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self._folder.create(_WORK_DIR)
        self._staged: dict[str, list[str]] = {}

        num_rows = df.count()
        num_tasks = math.ceil(num_rows / limit(spark, TASK_ROWS))
        deliveries = max(
            deliveries, math.ceil(num_tasks / get_target_parallelism(spark))
        )
        probabilities = [index / deliveries for index in range(1, deliveries)]
        bounds = df.selectExpr(f"{position} AS at").approxQuantile(
            "at", probabilities, 0.1 / deliveries
        )
        self._deliveries = RangeSlices([[int(bound)] for bound in sorted(set(bounds))])
        num_cores = min(
            spark.sparkContext.defaultParallelism, 2 + num_rows // _MIN_ROWS_PER_CORE
        )
        self._partitions = max(num_cores, math.ceil(num_tasks / deliveries))

    def checkpoint(self, name: str = "job") -> str:
        """Return a checkpoint location that lasts for the duration of the replay."""
        return self._path(f"{_WORK_DIR}/checkpoints/{name}")

    def feed(
        self,
        df: DataFrame,
        position: str | None = None,
        columns: Sequence[str] = ("*",),
    ) -> Feed:
        """Create a Parquet feed that replays `columns` of `df`, split by `position` if given."""
        positioned_df = df.selectExpr(
            *columns, f"{position or self._position} AS _position"
        )
        return Feed(
            self.spark,
            self._stage(positioned_df, "parquet"),
            positioned_df.drop("_position").schema,
        )

    def text_feed(self, lines: DataFrame, schema: StructType) -> Feed:
        """Create a text feed with `schema` that replays the `line_text` column of `lines`."""
        positioned_df = lines.selectExpr("line_text", f"{self._position} AS _position")
        return Feed(self.spark, self._stage(positioned_df, "text"), schema, "text")

    def run(self, *jobs: Job) -> None:
        """Run the jobs in order, one micro-batch per delivery. The last delivery ends the input."""
        for index in range(len(self._deliveries)):
            for feed_dir, staged_names in self._staged.items():
                if (partition_dir := f"delivery={index}") in staged_names:
                    self._folder.publish(
                        f"{feed_dir}/staged/{partition_dir}",
                        f"{feed_dir}/inbox/{index}",
                    )
            is_last = index == len(self._deliveries) - 1
            settings = {
                "spark.sql.shuffle.partitions": self._partitions,
                # The next delivery emits what this one finalized, so skip the no-data batch.
                "spark.sql.streaming.noDataMicroBatches.enabled": is_last,
            }
            with overridden(self.spark, settings):
                for job in jobs:
                    if is_last:
                        job.end_input()
                    job.catch_up()
            for feed_dir in self._staged:
                self._folder.withdraw(f"{feed_dir}/inbox/{index - 1}")
        self._folder.withdraw(_WORK_DIR)

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def _stage(self, positioned_df: DataFrame, file_format: str) -> str:
        """Stage rows partitioned by delivery and return the inbox they will be published to."""
        feed_dir = f"{_WORK_DIR}/feed{len(self._staged)}"
        delivery_expr = self._deliveries.number(positioned_df, ["_position"])
        df = positioned_df.selectExpr(
            "* EXCEPT (_position)", f"nvl2(_position, {delivery_expr}, 0) AS delivery"
        )
        df.write.save(
            self._path(f"{feed_dir}/staged"), file_format, partitionBy="delivery"
        )
        if not any(
            name.startswith("delivery=")
            for name in self._folder.names(f"{feed_dir}/staged")
        ):
            # Jobs create their outputs in their first batch, so write an empty file to trigger it.
            df.drop("delivery").write.save(
                self._path(f"{feed_dir}/staged/delivery=0"), file_format
            )
        self._staged[feed_dir] = self._folder.names(f"{feed_dir}/staged")
        self._folder.create(f"{feed_dir}/inbox")
        return self._path(f"{feed_dir}/inbox")


def replay_into_table(
    build_job: Callable[..., Job], *tables: DataFrame, position: str = BY_EVENT_TIME
) -> DataFrame:
    """Replay `tables` by `position`; return what `build_job(*streams, sink, checkpoint)` emits."""
    replay = Replay(tables[0], position)
    sink = Table.scratch(replay.spark, "results")
    streams = [replay.feed(df).stream() for df in tables]
    replay.run(build_job(*streams, sink, replay.checkpoint()))
    return sink.read()
