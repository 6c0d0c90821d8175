"""Estimate the probability, at ride start, of encountering an accident on the route.

The model is a table with one `hazard` per cell: the expected number of accidents a ride encounters
when crossing that cell. Hazards are summed along the route.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import DAY, to_micros, micros_between, add_micros
from curbflow.operators.accidents import AccidentLog
from curbflow.operators.cells import explode_route_cells
from curbflow.operators.skew import join_skewed
from curbflow.session import BROADCAST_ROWS, limit

# An accident left uncleared for hours keeps raising alerts. This hazard gives a risk of about 99%.
_STANDING_HAZARD = 5


def estimate_cell_hazards(
    starts: DataFrame,
    log: AccidentLog,
    as_of: str,
    ride_duration: timedelta = timedelta(minutes=15),
    stale_after: timedelta = timedelta(hours=4),
    prior_days: int = 2,
) -> DataFrame:
    """Estimate hazards from the START events and accidents before `as_of`, a timestamp expression.

    A ride is exposed to accidents that begin during it or shortly before. Each cell's accident rate
    is smoothed towards a traffic-based prior, weighted as `prior_days` days of observations.
    """
    duration = micros_between("event_time", "closed_time")
    accident_count, mean_duration_micros, observed_micros = log.periods.selectExpr(
        "count(*)",
        f"coalesce(avg(least({duration}, {to_micros(stale_after)}L)), 0)",
        f"coalesce({micros_between('min(event_time)', as_of)}, 0)",
    ).first()
    observed_micros = max(observed_micros, DAY)
    prior_micros = prior_days * DAY

    traffic = (
        explode_route_cells(starts, log.grid)
        .groupBy("cell_id")
        .agg(F.expr("count(*) AS crossings"))
    )
    traffic_shares = traffic.select(
        "cell_id",
        (F.col("crossings") / traffic.agg(F.sum("crossings")).scalar()).alias("share"),
    )
    is_stale = f"closed_time IS NULL AND event_time < {add_micros(as_of, -to_micros(stale_after))}"
    history = log.periods.groupBy("cell_id").agg(
        F.expr("count(*) AS accidents"), F.expr(f"max(int({is_stale})) AS standing")
    )
    hazard_per_accident = (mean_duration_micros + to_micros(ride_duration)) / (
        observed_micros + prior_micros
    )
    prior_count = f"share * {accident_count * prior_micros / observed_micros!r}D"
    base_hazard = f"(accidents + {prior_count}) * {hazard_per_accident!r}D"
    cells = traffic_shares.join(history, "cell_id", "full").fillna(0)
    return cells.selectExpr(
        "cell_id", f"{base_hazard} + standing * {_STANDING_HAZARD} AS hazard"
    )


def with_risk(starts: DataFrame, hazards: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Add `risk`, the probability of at least one alert, to deduplicated START events."""
    fits_broadcast = grid.cells <= limit(starts.sparkSession, BROADCAST_ROWS)
    route_hazards = join_skewed(
        explode_route_cells(starts, grid), hazards, ["cell_id"], "left", fits_broadcast
    )
    return route_hazards.groupBy(*starts.columns).agg(
        F.expr("1 - exp(-coalesce(sum(hazard), 0)) AS risk")
    )
