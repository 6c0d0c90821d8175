"""Forecast a day's pick-ups per district and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import DAY, HOUR, floor_to, utc_day, utc_hour

# Prior weight, in pick-ups, of the citywide hourly profile when smoothing a district's profile.
_CITY_WEIGHT = 100


def count_hourly_pickups(starts: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Count START events per district and hour, omitting hours with no events."""
    return starts.groupBy(
        F.expr(f"{grid.district('start_x', 'start_y')} AS district"),
        F.expr(f"{floor_to('start_time', HOUR)} AS hour_start"),
    ).agg(F.expr("count(*) AS pickups"))


def forecast_day(history: DataFrame, day: int) -> DataFrame:
    """Return the median `forecast` for each hour of a UTC day and each district in `history`.

    `history` is the output of `count_hourly_pickups`. The mean is the product of a district's daily
    volume, its hourly share and a day-of-week factor. The shares of low-volume districts are shrunk
    towards the citywide profile.
    """
    daily_totals = history.groupBy(F.expr(f"{utc_day('hour_start')} AS day")).agg(
        F.expr("sum(pickups) AS n")
    )
    is_same_weekday = f"pmod(day - ({day}), 7) = 0"
    ratio = f"median(IF({is_same_weekday}, n, NULL)) / median(n)"
    sample_size = f"count_if({is_same_weekday})"
    day_count, weekday_factor = daily_totals.selectExpr(
        "count(*)", f"coalesce(({ratio} * {sample_size} + 1) / ({sample_size} + 1), 1)"
    ).first()

    # Cap each hour's busiest day at what Poisson noise could explain, so that one-off spikes, such
    # as a crowd leaving a venue, do not inflate the forecast.
    trimmed_mean = f"(sum(pickups) - max(pickups)) / {max(day_count - 1, 1)}"
    outlier_cap = (
        f"{trimmed_mean} + 3 * sqrt({trimmed_mean} + 1)" if day_count > 2 else "NULL"
    )
    hour_spine = (
        history.select("district")
        .distinct()
        .selectExpr("district", "explode(sequence(0, 23)) AS hour", "0L AS pickups")
    )
    capped_totals = (
        history.selectExpr("district", f"{utc_hour('hour_start')} AS hour", "pickups")
        .unionByName(hour_spine)
        .groupBy("district", "hour")
        .agg(
            F.expr(
                f"double(sum(pickups) - max(pickups) + least(max(pickups), {outlier_cap})) AS n"
            )
        )
    )
    district_window = "OVER (PARTITION BY district)"
    means = capped_totals.selectExpr(
        "*", "sum(n) OVER (PARTITION BY hour) AS citywide"
    ).selectExpr(
        "district",
        f"timestamp_micros({day * DAY}L + hour * {HOUR}L) AS hour_start",
        f"""(n + {_CITY_WEIGHT} * citywide / sum(citywide) {district_window})
            / (sum(n) {district_window} + {_CITY_WEIGHT})
            * sum(n) {district_window} * {weekday_factor / max(day_count, 1)!r}D AS mean""",
    )
    poisson_median = "IF(mean < ln(2), 0, floor(mean + 1 / 3 - 0.02D / mean))"
    return means.selectExpr(
        "district", "hour_start", f"double({poisson_median}) AS forecast"
    )
