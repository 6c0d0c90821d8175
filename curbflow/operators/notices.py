"""Sessionize each ride's alerts into notices, split by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.times import floor_to, to_micros, micros_between
from curbflow.operators.ordering import window_clause

DEFAULT_GAP = timedelta(minutes=5)


def as_notices(alerts: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Pre-aggregate alerts into one partial notice per ride and time bucket of length `gap`.

    Each partial notice lists its distinct `cells`. Alerts in the same bucket always belong to the
    same notice, so even a hot ride id is reduced to one row per bucket before any sort.
    """
    return (
        alerts.groupBy(
            "ride_id", F.expr(f"{floor_to('alert_time', to_micros(gap))} AS slot")
        )
        .agg(
            F.expr("min(alert_time) AS first_time"),
            F.expr("max(alert_time) AS last_time"),
            F.expr("count(*) AS alerts"),
            F.expr("collect_set(cell_id) AS cells"),
        )
        .drop("slot")
    )


def merge_notices(
    partial_notices: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Merge a ride's partial notices that are at most `gap` apart. They must not overlap."""
    ride_window = window_clause(["ride_id"], ["first_time"])
    gap_expr = micros_between(f"lag(last_time) {ride_window}", "first_time")
    return (
        partial_notices.selectExpr("*", f"{gap_expr} > {to_micros(gap)}L AS begins")
        .selectExpr("*", f"count_if(begins) {ride_window} AS notice")
        .selectExpr("*", "posexplode(cells) AS (place, cell_id)")
        .groupBy("ride_id", "notice")
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("sum(IF(place = 0, alerts, 0)) AS alerts"),
            F.expr("collect_set(cell_id) AS cells"),
        )
        .drop("notice")
    )
