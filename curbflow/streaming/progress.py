"""Event-time progress tracking for a feed, robust to outlier timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from curbflow.functions.times import BEGINNING_OF_TIME, END_OF_TIME, HOUR

# A jump of more than _MAX_TIME_STEP is accepted only if most new events, and at least
# _MIN_CORROBORATING_EVENTS events in total, lie beyond the gap.
_MAX_TIME_STEP = HOUR
_MIN_CORROBORATING_EVENTS = 20


class ArrivalStats(NamedTuple):
    """Statistics for one time bucket of events. `fresh` counts those new in this micro-batch."""

    first: int
    last: int
    size: int
    fresh: int


class EventTimeProgress(NamedTuple):
    """The latest trusted event time (`newest`) and the watermark (`horizon`).

    Results are final up to the watermark.
    """

    newest: int | None = None
    horizon: int = BEGINNING_OF_TIME

    def after(
        self, arrivals: Sequence[ArrivalStats], lateness_us: int
    ) -> EventTimeProgress:
        """Advance event time over `arrivals`, stopping at the first uncorroborated jump."""
        if not (arrivals := sorted(arrivals)):
            return self
        remaining = sum(bucket.size for bucket in arrivals)
        total_new = remaining_new = sum(bucket.fresh for bucket in arrivals)
        max_time = self.newest
        if max_time is None:
            running_counts = accumulate(bucket.size for bucket in arrivals)
            max_time = next(
                bucket.first
                for bucket, count in zip(arrivals, running_counts)
                if 2 * count >= remaining
            )
        for bucket in arrivals:
            is_jump = bucket.first - max_time > max(_MAX_TIME_STEP, lateness_us)
            if is_jump and (
                remaining < _MIN_CORROBORATING_EVENTS or 2 * remaining_new <= total_new
            ):
                break
            max_time = max(max_time, bucket.last)
            remaining, remaining_new = (
                remaining - bucket.size,
                remaining_new - bucket.fresh,
            )
        return EventTimeProgress(
            max_time, max(self.horizon, max_time - lateness_us - 1)
        )

    def until(self, heartbeat: int | None) -> EventTimeProgress:
        """Advance the watermark to `heartbeat`, up to which the input is declared complete."""
        if heartbeat is None or heartbeat <= self.horizon:
            return self
        return EventTimeProgress(
            heartbeat if self.newest is None else max(self.newest, heartbeat), heartbeat
        )

    def require_open(self) -> None:
        """Raise if the input has ended, rather than treat all further events as late."""
        if self.horizon >= END_OF_TIME:
            raise ValueError(
                "this checkpoint has been drained; new input needs a new checkpoint"
            )
