"""Detect the location and time of accidents using only trip delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.columns import with_columns_computed_once
from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import HOUR, floor_to
from curbflow.models.regression import fit, with_features, with_prediction
from curbflow.operators.accidents import AccidentLog
from curbflow.operators.cells import explode_route_cells
from curbflow.operators.cleansing import POINT_COLUMNS
from curbflow.operators.range_join import join_on_time_range
from curbflow.sources.scratch import materialize

# Clip each trip's delay, the residual of ln(duration), to plus or minus this value.
_MAX_DELAY = 0.6
_MIN_WEIGHT = 0.1


def compute_accident_scores(
    plausible_trips: DataFrame, grid: Grid = CITY, min_trips: int = 10
) -> DataFrame:
    """Compute a delay `score` for each cell and hour crossed by at least `min_trips` trips.

    Delays are residuals of a regression on route, distance and time of day, so normal congestion
    does not count. Like a test statistic, the score is the weighted sum of delays divided by the
    square root of the total weight. Trips that start near the middle of the hour weigh most.
    """
    features_df = materialize(
        with_features(plausible_trips, grid, ["ln(travel_distance)"])
    )
    predictions = with_prediction(
        features_df, fit(features_df, "ln(duration_ms)"), "usual"
    )
    delay = f"least(greatest(ln(duration_ms) - usual, -{_MAX_DELAY}D), {_MAX_DELAY}D)"
    hours = f"sequence(unix_micros({floor_to('start_time', HOUR)}), unix_micros(end_time), {HOUR}L)"
    time_weight = f"1 - abs(unix_micros(start_time) - hour - {HOUR // 2}) / {HOUR}"
    trip_hours = with_columns_computed_once(
        predictions.selectExpr("*", f"explode({hours}) AS hour"),
        delay=delay,
        weight=f"greatest({time_weight}, {_MIN_WEIGHT}D)",
    )
    score = F.expr("sum(weight * delay) / sqrt(sum(weight)) AS score")
    return (
        explode_route_cells(
            trip_hours.select(*POINT_COLUMNS, "hour", "delay", "weight"), grid
        )
        .groupBy("cell_id", F.timestamp_micros("hour").alias("hour_start"))
        .agg(F.count("*").alias("trips"), score)
        .filter(f"trips >= {min_trips}")
    )


def with_reported(scores: DataFrame, log: AccidentLog) -> DataFrame:
    """Add `reported`: whether a since-cleared accident was active in the cell at mid-hour."""
    scores = materialize(scores)
    closed_periods = log.periods.filter("closed_time IS NOT NULL")
    reported = join_on_time_range(
        scores.filter(log.may_be_blocked),
        f"unix_micros(hour_start) + {HOUR // 2}",
        closed_periods.select("cell_id", "event_time", "closed_time"),
        "unix_micros(event_time)",
        "unix_micros(closed_time)",
        "cell_id",
        smaller="periods",
        broadcast=log.fits_broadcast,
    )
    join_keys = ["cell_id", "hour_start"]
    reported_flags = reported.selectExpr(*join_keys, "true AS reported").distinct()
    return scores.join(reported_flags, join_keys, "left").fillna(False, "reported")
