"""Data quality metrics for the ride feed and its topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.measures import is_usable_distance
from curbflow.functions.times import HOUR, floor_to, to_micros, micros_between
from curbflow.operators.cleansing import HAS_POSITION, IS_COMPLETE, is_inside
from curbflow.operators.lateness import DEFAULT_ALLOWANCE
from curbflow.operators.ordering import window_clause
from curbflow.sources.messages import decode_messages

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_LAG_ACCURACY = 10_000


def summarize_feed_quality(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Count total, duplicate and clean events per hour, and those failing each quality check."""
    quality_flags = {
        "incomplete": f"NOT {IS_COMPLETE}",
        "no_position": f"NOT {HAS_POSITION}",
        "outside": f"{HAS_POSITION} AND NOT {is_inside(grid)}",
        "bad_distance": f"NOT is_start AND NOT {is_usable_distance('travel_distance')}",
        "clean": f"{IS_COMPLETE} AND {is_inside(grid)}",
    }
    # Duplicates have identical flags, so the flags can go in the key of the only large shuffle.
    event_counts = rides.groupBy(
        F.expr(f"{floor_to('event_time', HOUR)} AS hour_start"),
        "seq",
        *(
            F.expr(f"{condition} AS {name}")
            for name, condition in quality_flags.items()
        ),
    ).count()
    return event_counts.groupBy("hour_start").agg(
        F.expr("sum(count) AS events"),
        F.expr("sum(count - 1) AS copies"),
        *(F.expr(f"sum(IF({name}, count, 0)) AS {name}") for name in quality_flags),
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report offset range, gaps and unkeyed, malformed and duplicate counts per topic partition."""
    valid_counts = (
        decode_messages(messages)
        .filter("status = 'ok'")
        .groupBy("ride_id", "seq", "msg_partition")
        .agg(F.expr("count(*) AS readable"), F.expr("min(msg_time) AS msg_time"))
    )
    arrival_window = window_clause(["ride_id", "seq"], ["msg_time", "msg_partition"])
    partition_counts = (
        valid_counts.selectExpr(
            "*", f"readable - int(row_number() {arrival_window} = 1) AS resent"
        )
        .groupBy("msg_partition")
        .agg(F.expr("sum(readable) AS readable"), F.expr("sum(resent) AS resent"))
    )
    return (
        _offset_coverage(messages)
        .join(partition_counts, "msg_partition", "left")
        .selectExpr(
            "msg_partition",
            "messages",
            "first_offset",
            "last_offset",
            "last_offset - first_offset + 1 - messages AS missing_offsets",
            "runs - 1 AS gaps",
            "unkeyed",
            "messages - coalesce(readable, 0) AS unreadable",
            "coalesce(resent, 0) AS resent",
        )
    )


def _offset_coverage(messages: DataFrame) -> DataFrame:
    """Count the runs of contiguous offsets in each partition without sorting it.

    Offsets are packed into 64-bit masks. A run begins at each set bit whose predecessor is unset;
    the predecessor of a mask's lowest bit is the highest bit of the previous mask.
    """
    masks = messages.groupBy(
        "msg_partition", F.expr("shiftright(msg_offset, 6) AS block")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS mask"),
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
        F.expr("count_if(msg_key IS NULL) AS unkeyed"),
    )
    carry_bits = masks.filter("mask < 0").selectExpr(
        "msg_partition", "block + 1 AS block", "1L AS carry"
    )
    return (
        masks.join(carry_bits, ["msg_partition", "block"], "left")
        .groupBy("msg_partition")
        .agg(
            F.expr("sum(bit_count(mask)) AS messages"),
            F.expr("min(first_offset) AS first_offset"),
            F.expr("max(last_offset) AS last_offset"),
            F.expr(
                "sum(bit_count(mask & ~(shiftleft(mask, 1) | coalesce(carry, 0L)))) AS runs"
            ),
            F.expr("sum(unkeyed) AS unkeyed"),
        )
    )


def compute_delivery_lag(
    messages: DataFrame, allowed_lateness: timedelta = DEFAULT_ALLOWANCE
) -> DataFrame:
    """Summarize the lag from event time to topic arrival per arrival hour, with approximate quantiles."""
    lags = (
        decode_messages(messages)
        .filter("event_time IS NOT NULL")
        .selectExpr(
            f"{floor_to('msg_time', HOUR)} AS hour_start",
            f"{micros_between('event_time', 'msg_time')} AS lag",
        )
    )
    hourly_stats = lags.groupBy("hour_start").agg(
        F.expr("count(*) AS messages"),
        F.expr(f"count_if(lag > {to_micros(allowed_lateness)}L) AS over_allowance"),
        F.expr("max(lag) AS max_us"),
        F.expr(
            f"percentile_approx(lag, array(0.5, 0.95, 0.99), {_LAG_ACCURACY}) AS quantiles"
        ),
    )
    return hourly_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_us",
        "quantiles[1] AS p95_us",
        "quantiles[2] AS p99_us",
    )
