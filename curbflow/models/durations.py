"""Trip duration prediction, anomaly scoring and accident effect estimation.

Congestion delays a trip in proportion to its length, so all three are modelled on a log scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.measures import MAX_TRIP_MS, MIN_TRIP_MS, is_usable_distance
from curbflow.functions.times import HOUR, floor_to
from curbflow.models.regression import fit, with_features, with_prediction
from curbflow.operators.trips import IMPLAUSIBLE_REASON_EXPR, filter_plausible_trips
from curbflow.sources.scratch import materialize

# Interquartile range and 97.5th percentile of the standard normal distribution.
_NORMAL_IQR = 1.349
_NORMAL_95 = 1.96

# Keeps z-scores finite when the residuals have almost no variance.
_MIN_SPREAD = 0.01


@dataclass(frozen=True)
class DurationModel:
    """Predicts the median duration of a ride from its `start_time`, origin and destination."""

    regression: LinearRegressionModel | None
    grid: Grid = CITY

    @classmethod
    def train(cls, plausible_trips: DataFrame, grid: Grid = CITY) -> DurationModel:
        """Fit the model, scanning the input several times. Empty input gives null predictions."""
        return cls(fit(with_features(plausible_trips, grid), "ln(duration_ms)"), grid)

    @classmethod
    def load(cls, path: str, grid: Grid = CITY) -> DurationModel:
        """Load a saved model, which must have been trained on the same grid."""
        return cls(LinearRegressionModel.load(path), grid)

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        if self.regression is None:
            raise ValueError("the model has seen no trips")
        self.regression.save(path)

    def predict(self, starts: DataFrame) -> DataFrame:
        """Add the predicted duration as a `predicted_ms` column."""
        scored = with_prediction(
            with_features(starts, self.grid), self.regression, "_log_ms"
        )
        clipped_ms = f"least(greatest(exp(_log_ms), {MIN_TRIP_MS}), {MAX_TRIP_MS})"
        return scored.select(
            *starts.columns,
            F.expr(f"nvl2(_log_ms, {clipped_ms}, NULL) AS predicted_ms"),
        )


def compute_anomaly_scores(
    trips: DataFrame, grid: Grid = CITY, threshold: float = 4.0
) -> DataFrame:
    """Score each trip's deviation from the expected distance and duration for its route and hour.

    Expected values are fitted on plausible trips. `distance_z` and `duration_z` are robust
    z-scores, and `score` is their Euclidean norm. `finding` is 'faulty_meter' for implausible
    trips. Otherwise it names the larger deviation, or is null if the score is below `threshold`.
    """
    # The offsets of 100 metres and one minute keep tiny and missing values from dominating.
    distance = f"IF({is_usable_distance('travel_distance')}, travel_distance, 0)"
    log_targets = {
        "distance": f"ln({distance} + 0.1D)",
        "duration": "ln(duration_ms + 60000)",
    }
    scored = materialize(with_features(trips, grid))
    for name, target in log_targets.items():
        scored = with_prediction(
            scored, fit(filter_plausible_trips(scored), target), f"usual_{name}"
        )
        scored = scored.selectExpr("*", f"{target} - usual_{name} AS {name}_z")

    z_score_cols = [f"{name}_z" for name in log_targets]
    quartiles = filter_plausible_trips(scored).approxQuantile(
        z_score_cols, [0.25, 0.5, 0.75], 0.001
    )
    for name, col_quartiles in zip(z_score_cols, quartiles):
        q1, median, q3 = col_quartiles or (0, 0, 0)
        robust_std = max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)
        scored = scored.withColumn(name, (F.col(name) - median) / robust_std)

    return scored.selectExpr(
        "ride_id",
        "start_time",
        "travel_distance",
        "nvl2(usual_distance, greatest(exp(usual_distance) - 0.1D, 0), NULL) AS expected_distance",
        "duration_ms",
        "nvl2(usual_duration, greatest(exp(usual_duration) - 60000, 0), NULL) AS expected_ms",
        *z_score_cols,
        "hypot(distance_z, duration_z) AS score",
        f"""CASE WHEN {IMPLAUSIBLE_REASON_EXPR} IS NOT NULL THEN 'faulty_meter'
            WHEN score < {threshold} THEN NULL
            WHEN abs(distance_z) >= abs(duration_z) THEN IF(distance_z > 0, 'detour', 'shortfall')
            ELSE IF(duration_z > 0, 'slow', 'fast') END AS finding""",
    )


def estimate_accident_effect(
    trips_with_alerts: DataFrame, grid: Grid = CITY
) -> DataFrame:
    """Estimate the minutes an accident on the route adds to a trip, overall and by distance band.

    `trips_with_alerts` holds plausible trips with an `alerts` count. Long trips through the busy
    centre are both slower and more often alerted, so the raw difference, `naive_minutes`, is
    confounded. Instead, alerted trips are compared with a baseline fitted on the route, distance
    and time of day of unalerted trips. Trips in the same hour share accidents and traffic, so the
    standard error is clustered by hour. The bounds form a 95% confidence interval.
    """
    features_df = materialize(
        with_features(trips_with_alerts, grid, ["ln(travel_distance)"])
    )
    model = fit(features_df.filter("alerts = 0"), "ln(duration_ms)")

    distance_band = """CASE WHEN travel_distance < 2 THEN 'under 2 km'
        WHEN travel_distance <= 5 THEN '2 to 5 km' ELSE 'over 5 km' END"""
    measures = {
        "trips": "1",
        "minutes": "duration_ms / 60000",
        "usual": "exp(log_ms) / 60000",
    }
    sum_exprs = {
        f"{group}_{name}": f"sum(IF({condition}, {expr}, 0))"
        for group, condition in {"alerted": "alerts > 0", "other": "alerts = 0"}.items()
        for name, expr in measures.items()
    }
    hourly_totals = (
        with_prediction(features_df, model, "log_ms")
        .selectExpr("*", f"explode(array('all', {distance_band})) AS trip_length")
        .groupBy("trip_length", F.expr(floor_to("start_time", HOUR)))
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in sum_exprs.items()))
    )
    band_totals = ", ".join(
        f"sum({name}) OVER (PARTITION BY trip_length) AS {name}" for name in sum_exprs
    )
    # `scale` calibrates the predicted medians to sum to the actual duration of the unalerted trips.
    # `pull` is each hour's influence on the estimate.
    estimates = hourly_totals.selectExpr(
        "*", f"struct({band_totals}) AS band"
    ).selectExpr(
        "trip_length",
        "band",
        "try_divide(band.other_minutes, band.other_usual) AS scale",
        "band.alerted_minutes - scale * band.alerted_usual AS excess",
        "try_divide(excess, band.alerted_trips) AS added",
        "try_divide(band.alerted_usual, band.other_usual) AS leverage",
        """try_divide(alerted_minutes - scale * alerted_usual - added * alerted_trips
            - (other_minutes - scale * other_usual) * leverage, band.alerted_trips) AS pull""",
    )
    band_effects = estimates.groupBy("trip_length").agg(
        F.expr("first(band) AS band"),
        F.expr("first(added) AS added_minutes"),
        F.expr("sqrt(count(*) * var_samp(pull)) AS std_error"),
    )
    return band_effects.selectExpr(
        "trip_length",
        "band.alerted_trips + band.other_trips AS trips",
        "band.alerted_trips",
        """try_divide(band.alerted_minutes, band.alerted_trips)
            - try_divide(band.other_minutes, band.other_trips) AS naive_minutes""",
        "added_minutes",
        "std_error",
        f"added_minutes - {_NORMAL_95}D * std_error AS low_minutes",
        f"added_minutes + {_NORMAL_95}D * std_error AS high_minutes",
    )
