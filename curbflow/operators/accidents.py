"""The accident side of all joins between rides and accidents."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.operators.activity import Activity
from curbflow.operators.cells import explode_route_cells
from curbflow.operators.cleansing import CLEARANCE, EVENT_ORDER, ONSET, clean_accidents
from curbflow.operators.ordering import with_running_aggregates
from curbflow.operators.skew import HotKeys, detect_hot_keys, per_key
from curbflow.session import BROADCAST_ROWS, HOT_KEY_ROWS, limit

# Map each cell to a bit in a 32 KiB bitmap. Cells collide if the grid has more cells than bits.
_BITMAP_WORDS = 4096
_WORD_INDEX = f"shiftright(cell_id, 6) & {_BITMAP_WORDS - 1}"
_BIT_INDEX = "cell_id & 63"


class AccidentLog:
    """Cleaned accident events and the datasets derived from them.

    The event count is computed once. Each derived dataset has at most a few rows per event, so
    that count determines whether joins with rides use a broadcast or a shuffle.
    """

    def __init__(
        self, events: DataFrame, grid: Grid = CITY, max_age: timedelta | None = None
    ) -> None:
        self.events = events
        self.grid = grid
        self.max_age = max_age

    @classmethod
    def of(
        cls, accidents: DataFrame, grid: Grid = CITY, max_age: timedelta | None = None
    ) -> AccidentLog:
        """Clean a raw accident table and build a log from it."""
        return cls(clean_accidents(accidents, grid), grid, max_age)

    @cached_property
    def _census(self) -> tuple[int, list[int]]:
        """The event count and a fixed-size bitmap of the cells that have events."""
        bitmap_words = self.events.groupBy(F.expr(_WORD_INDEX)).agg(
            F.expr(f"bit_or(shiftleft(1L, {_BIT_INDEX}))"), F.count("*")
        )
        total_count, bitmap = 0, [0] * _BITMAP_WORDS
        for word_idx, bits, event_count in bitmap_words.collect():
            total_count, bitmap[word_idx] = total_count + event_count, bits
        return total_count, bitmap

    @property
    def size(self) -> int:
        return self._census[0]

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= limit(self.events.sparkSession, BROADCAST_ROWS)

    def hot(self, key: str) -> HotKeys:
        """Detect hot keys in a column, skipping the scan if the log is too small to have any."""
        if self.size < limit(self.events.sparkSession, HOT_KEY_ROWS):
            return HotKeys()
        return detect_hot_keys(self.events, key)

    @property
    def onsets(self) -> DataFrame:
        return self.events.filter(f"kind = {ONSET}")

    @cached_property
    def activity(self) -> Activity:
        return Activity(self.events, "accident_id", "cell_id", self.hot("accident_id"))

    @cached_property
    def periods(self) -> DataFrame:
        """One row per period in which an accident is active in its cell."""
        return self.activity.periods(self.max_age)

    @cached_property
    def may_be_blocked(self) -> str:
        """A cheap SQL pre-filter for cells with accident events. False positives are possible."""
        bitmap_expr = f"from_json('{self._census[1]}', 'array<bigint>')"
        return f"getbit({bitmap_expr}[{_WORD_INDEX}], {_BIT_INDEX}) = 1"

    def crossed_by(self, routes: DataFrame) -> DataFrame:
        """Explode each route into one row per `cell_id` that may have an accident event."""
        return explode_route_cells(routes, self.grid).filter(self.may_be_blocked)

    def levels(self, periods: DataFrame | None = None) -> DataFrame:
        """Return each period start and end with the cell's running count of `active` accidents.

        `following` holds the time and kind of the cell's next period boundary.
        """
        periods = self.periods if periods is None else periods
        boundaries = periods.selectExpr(
            "cell_id",
            f"""stack(2, event_time, {ONSET}, seq, 1,
                closed_time, {CLEARANCE}, coalesce(closed_seq, seq), -1
            ) AS (event_time, kind, seq, change)""",
        ).filter("event_time IS NOT NULL")

        def count_active(df: DataFrame) -> DataFrame:
            return with_running_aggregates(
                df,
                ["cell_id"],
                EVENT_ORDER,
                before={"active": ("sum", "change")},
                after={"following": ("min", "struct(event_time, kind)")},
            )

        running_counts = per_key(
            boundaries, "cell_id", EVENT_ORDER, count_active, self.hot("cell_id")
        )
        return running_counts.withColumn("active", F.expr("active + change")).drop(
            "change"
        )
