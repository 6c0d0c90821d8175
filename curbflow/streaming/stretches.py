"""Run the order-dependent batch operators over a stream, one event-time interval at a time.

Keyed state functions send all events for a key to one task, and a taxi rank or a ride id shared by
unconfigured meters can account for much of the feed. Spark's watermark also advances on any event,
even one with a bad timestamp, and drops events behind it. These jobs therefore use `foreachBatch`
with side tables for buffered events, open rides and late events. Each completed interval goes
through the same skew-resistant operators as historical data, and touches only the state of rides
that it has events for.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing
from datetime import timedelta
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbflow.functions.times import BEGINNING_OF_TIME, END_OF_TIME, HOUR, to_micros
from curbflow.operators.cleansing import END, START
from curbflow.operators.lateness import allowance_us
from curbflow.operators.skew import (
    HotKeys,
    detect_hot_keys,
    build_key_filter,
    ensure_min_parallelism,
)
from curbflow.session import BROADCAST_ROWS, HOT_KEY_ROWS, limit
from curbflow.sources.sinks import Sink
from curbflow.sources.tables import DELETED_COL, Table
from curbflow.streaming.job import HEARTBEAT_COL, Job
from curbflow.streaming.progress import ArrivalStats

# Optional struct column that holds unparseable input, in rows whose `kind` is null.
MALFORMED_COL = "_malformed"

_ROLE_COL = "_role"
_MAX_PENDING_LIST_SIZE = 32


class EventBatch:
    """The `events` released by one micro-batch, including duplicates, and the resulting writes.

    When processing in event order, event times fall in (`since`, `horizon`], in microseconds.
    Late ENDs and clearances are the exception: they are included so they can close open state.
    """

    events: DataFrame

    def __init__(self, job: Job, tag: str) -> None:
        self.job = job
        self.tag = tag
        self.since = BEGINNING_OF_TIME
        self.horizon = END_OF_TIME
        self.census: list[Row] = []
        self._cached: list[DataFrame] = []
        self._pool = ThreadPoolExecutor()
        self._writes: list[Future] = []
        self._leading_writes = 0

    @property
    def size(self) -> int:
        """An upper bound on the number of events."""
        return sum(group.size for group in self.census)

    def may_have(self, *kinds: int) -> bool:
        """Return whether events of these kinds may be present. False positives are possible."""
        return any(group.kind in kinds for group in self.census)

    def hot(self, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys among events and state rows. A key has at most one state row per cell."""
        return detect_hot_keys(df, key) if self._is_large else HotKeys()

    def resume(self, name: str, df: DataFrame) -> DataFrame:
        """Union `df` with the latest state that an earlier batch saved under `name`."""
        state_df = self.job.side_table(name).read_before(self.tag)
        return df if state_df is None else df.unionByName(state_df)

    def carry(self, name: str, df: DataFrame) -> None:
        """Overwrite the state with `df`, which must be small. Retries still see the prior state."""
        self.write(self.job.side_table(name).replace, df)

    def write(self, writer: Callable[[DataFrame, str], None], df: DataFrame) -> None:
        """Write `df` asynchronously with `writer`. The tag makes reordering and retries safe."""
        self._writes.append(self._after_shared(lambda: writer(df, self.tag)))

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist `df` until the batch is closed."""
        self._cached.append(df.persist())
        return df

    def share(self, df: DataFrame) -> DataFrame:
        """Cache an expensive DataFrame that the next write is expected to materialize.

        In large batches, later writes wait for that one so they do not each recompute it.
        """
        self.cache(df)
        if self._is_large:
            self._leading_writes = len(self._writes) + 1
        return df

    def commit(self) -> None:
        """Wait for all writes to finish."""
        for future in self._writes:
            future.result()

    def close(self) -> None:
        self._pool.shutdown()
        for df in reversed(self._cached):
            df.unpersist()

    def _after_shared(self, action: Callable[[], object]) -> Future:
        dependencies = self._writes[: self._leading_writes]

        @inheritable_thread_target(self.job.spark)
        def run() -> None:
            for future in dependencies:
                future.result()
            action()

        return self._pool.submit(run)

    @property
    def _is_large(self) -> bool:
        return self.size >= limit(self.job.spark, HOT_KEY_ROWS)


class OpenRides:
    """The pending STARTs in state table `name`, split by whether the batch affects them.

    A ride id is `touched` if it appears in `events` or if one of its rows has reached `max_age`.
    The others are `dormant` and are neither shuffled nor rewritten.
    """

    def __init__(
        self,
        batch: EventBatch,
        name: str,
        events: DataFrame,
        max_age: timedelta | None = None,
    ) -> None:
        self._stretch = batch
        self._events = events
        self._max_age = max_age
        self._most = limit(batch.job.spark, BROADCAST_ROWS)
        self._table: Table = batch.job.side_table(name, ["ride_id"])
        touched_df = self._read(lambda df: self._match(df, "semi"))
        self._is_first = touched_df is None
        self.touched = (
            events.limit(0) if touched_df is None else batch.cache(touched_df)
        )

    @cached_property
    def dormant(self) -> DataFrame:
        if self._is_first:
            return self.touched
        # Even a large batch touches few open rides, so anti-join on those to find the rest.
        has_many_ids = self._stretch.size > self._most and self._few_carried is None
        broadcast_touched = has_many_ids and self.touched.count() <= self._most
        key_filter = (
            _build_broadcast_key_filter(self.touched)
            if broadcast_touched
            else self._match
        )
        return self._read(lambda df: key_filter(df, "anti"))

    def keep(self, df: DataFrame) -> None:
        """Replace the touched state rows with `df`."""
        if self._is_first:
            self._stretch.write(self._table.replace, df)
        else:
            tombstones = self.touched.selectExpr("ride_id", f"true AS {DELETED_COL}")
            changes = df.unionByName(tombstones, allowMissingColumns=True)
            self._stretch.write(self._table.upsert, changes)

    def _read(
        self, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame | None:
        if self._few_carried is not None:
            return row_filter(self._few_carried)
        return self._table.read_before(self._stretch.tag, row_filter)

    @cached_property
    def _few_carried(self) -> DataFrame | None:
        """The full state, cached, if it is small enough to broadcast and the batch is not.

        Without a maximum age the state grows unbounded, so its size is not checked.
        """
        batch = self._stretch
        if self._max_age is None or batch.size <= self._most:
            return None
        can_broadcast = 0 < self._table.rows_stored_before(batch.tag) <= self._most
        return (
            batch.cache(self._table.read_before(batch.tag)) if can_broadcast else None
        )

    @cached_property
    def _match(self) -> Callable[[DataFrame, str], DataFrame]:
        batch = self._stretch
        ride_ids = self._events.select("ride_id")
        if self._few_carried is not None:
            ride_ids = _build_broadcast_key_filter(self._few_carried)(ride_ids, "semi")
        if self._max_age is not None:
            is_expired = f"unix_micros(event_time) <= {batch.horizon - to_micros(self._max_age)}L"
            ride_ids = ride_ids.union(self._read().filter(is_expired).select("ride_id"))
        elif batch.size <= self._most:
            return _build_broadcast_key_filter(ride_ids)
        return build_key_filter(ride_ids, "ride_id")


def _build_broadcast_key_filter(
    small_df: DataFrame,
) -> Callable[[DataFrame, str], DataFrame]:
    """Like `build_key_filter`, for ride ids already known to fit in a broadcast."""
    return lambda df, how: df.join(
        F.broadcast(small_df.select("ride_id")), "ride_id", how
    )


def process_in_event_order(
    job: Job,
    events: DataFrame,
    lateness: timedelta,
    process: Callable[[EventBatch], None],
    quarantine: Sink | None = None,
) -> Job:
    """Buffer events, which must have a `kind`, and `process` them once the watermark reaches them.

    Only ride events advance event time. An event with a timestamp far ahead of the others stays
    buffered until they catch up. Events that arrive behind the watermark are appended to the job's
    late events table.
    """
    lateness_us = allowance_us(lateness)
    buffer_table = job.side_table("waiting")

    def handle_batch(batch: EventBatch, batch_df: DataFrame) -> None:
        prev_progress = job.progress_before(batch.tag)
        batch.since, is_after_watermark = (
            prev_progress.horizon,
            f"unix_micros(event_time) > {prev_progress.horizon}L",
        )
        df = batch_df.selectExpr(
            "*", f"IF({is_after_watermark}, 'fresh', 'late') AS {_ROLE_COL}"
        )
        if (buffered_df := buffer_table.read_before(batch.tag)) is not None:
            buffered_df = buffered_df.filter(is_after_watermark).selectExpr(
                "*", f"'held' AS {_ROLE_COL}"
            )
            df = df.unionByName(buffered_df, allowMissingColumns=True)
        df, stats, heartbeat = _collect_batch_stats(batch, df, quarantine)
        if any(group.role != "held" for group in stats):
            prev_progress.require_open()

        ride_stats = [
            ArrivalStats(
                group.first, group.last, group.size, group.size * (group.role != "held")
            )
            for group in stats
            if group.kind in (START, END)
        ]
        progress = prev_progress.after(ride_stats, lateness_us).until(heartbeat)
        job.record_progress(batch.tag, progress)
        batch.horizon = watermark = progress.horizon

        def filter_events(condition: str) -> DataFrame:
            return df.filter(condition).drop(_ROLE_COL)

        if any(group.role == "late" for group in stats):
            batch.write(job.late_events.append, filter_events(f"{_ROLE_COL} = 'late'"))
        is_ready = f"unix_micros(event_time) <= {watermark}L"
        num_new, num_buffered = (
            sum(
                group.size
                for group in stats
                if group.role == role and group.last > watermark
            )
            for role in ("fresh", "held")
        )
        if (
            num_new
            and num_buffered > num_new
            and len(buffer_table.current_paths) < _MAX_PENDING_LIST_SIZE
        ):
            batch.write(
                buffer_table.append,
                filter_events(f"NOT {is_ready} AND {_ROLE_COL} = 'fresh'"),
            )
        elif num_new:
            batch.write(buffer_table.replace, filter_events(f"NOT {is_ready}"))

        batch.census = [group for group in stats if group.first <= watermark]
        batch.events = filter_events(
            f"{is_ready} AND ({_ROLE_COL} != 'late' OR kind >= {END})"
        )
        if batch.census or watermark > prev_progress.horizon:
            process(batch)

    return _foreach_event_batch(
        job, events.unionByName(job.ticks(), allowMissingColumns=True), handle_batch
    )


def process_in_arrival_order(
    job: Job,
    events: DataFrame,
    process: Callable[[EventBatch], None],
    quarantine: Sink | None = None,
) -> Job:
    """Pass events to `process` as soon as they arrive. No event is treated as late."""

    def handle_batch(batch: EventBatch, batch_df: DataFrame) -> None:
        incoming_df = batch_df.selectExpr(
            "*", f"'fresh' AS {_ROLE_COL}", f"bigint(NULL) AS {HEARTBEAT_COL}"
        )
        df, batch.census, _ = _collect_batch_stats(
            batch, incoming_df, quarantine, by_hour=False
        )
        batch.events = df.drop(_ROLE_COL)
        process(batch)

    return _foreach_event_batch(job, events, handle_batch)


def _collect_batch_stats(
    batch: EventBatch, df: DataFrame, quarantine: Sink | None, by_hour: bool = True
) -> tuple[DataFrame, list[Row], int | None]:
    """Return a batch's events, their statistics by role, kind and hour, and its latest heartbeat.

    The input is cached so it is read only once. Malformed rows go to `quarantine`, if given.
    """
    df = batch.cache(ensure_min_parallelism(df))
    event_time_us = "unix_micros(event_time)"
    hour_bucket = (
        f"IF({by_hour} AND {_ROLE_COL} != 'late', {event_time_us} DIV {HOUR}, NULL)"
    )
    groups = (
        df.groupBy(F.col(_ROLE_COL).alias("role"), "kind", F.expr(hour_bucket))
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"min({event_time_us}) AS first"),
            F.expr(f"max({event_time_us}) AS last"),
            F.expr(f"max({HEARTBEAT_COL}) AS tick"),
            F.expr(f"count_if(kind IS NULL AND {HEARTBEAT_COL} IS NULL) AS malformed"),
        )
        .collect()
    )
    if quarantine is not None and any(group.malformed for group in groups):
        malformed_df = df.filter(f"{MALFORMED_COL} IS NOT NULL").select(
            f"{MALFORMED_COL}.*"
        )
        batch.write(quarantine.append, malformed_df)
    events = df.filter("kind IS NOT NULL").drop(HEARTBEAT_COL, MALFORMED_COL)
    heartbeat = max(
        (group.tick for group in groups if group.tick is not None), default=None
    )
    return events, [group for group in groups if group.kind is not None], heartbeat


def _foreach_event_batch(
    job: Job, stream: DataFrame, handler: Callable[[EventBatch, DataFrame], None]
) -> Job:
    def run_batch(batch_df: DataFrame, tag: str) -> None:
        with closing(EventBatch(job, tag)) as batch:
            handler(batch, batch_df)
            batch.commit()

    return job.each_batch("events", stream, run_batch)
