"""Ridge regression on the features available when a ride starts: time, origin and destination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import utc_date, utc_hour

# Number of zones along each axis of the city. Keeps the feature count low enough to fit the model
# in a single pass with the normal equation solver.
_ZONES_PER_AXIS = 14

# Fixed overhead of starting and stopping, expressed as an approximate equivalent driving distance.
_OVERHEAD_METRES = 300

# Just enough L2 regularization to give collinear features a unique solution.
_PENALTY = 1e-4


def with_features(
    rides: DataFrame, grid: Grid = CITY, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Add a `features` vector built from `start_time`, the ride's coordinates and `extra_exprs`."""
    log_distance = f"log1p({grid.metres('end_x - start_x', 'end_y - start_y')} / {_OVERHEAD_METRES})"
    numeric_cols = {
        f"_number{i}": F.expr(expr)
        for i, expr in enumerate(
            [log_distance, f"pow({log_distance}, 2)", *extra_exprs]
        )
    }

    def build_zone_feature(x: str, y: str) -> tuple[str, int]:
        column = f"int(({x}) / {grid.width} * {_ZONES_PER_AXIS})"
        row = f"int(({y}) / {grid.height} * {_ZONES_PER_AXIS})"
        return f"{row} * {_ZONES_PER_AXIS} + {column}", _ZONES_PER_AXIS**2

    hour = utc_hour("start_time")
    is_weekend = f"int(weekday({utc_date('start_time')}) >= 5)"
    categorical_cols = {
        "_hour": (hour, 24),
        "_hour_by_day_type": (f"{hour} + 24 * {is_weekend}", 48),
        "_origin": build_zone_feature("start_x", "start_y"),
        "_midway": build_zone_feature("(start_x + end_x) / 2", "(start_y + end_y) / 2"),
        "_destination": build_zone_feature("end_x", "end_y"),
    }
    raw_features = rides.withColumns(numeric_cols).select(
        "*",
        *(
            F.expr(expr).alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
            )
            for name, (expr, cardinality) in categorical_cols.items()
        ),
    )
    one_hot_cols = [f"{name}_flags" for name in categorical_cols]
    encoder = OneHotEncoder(
        inputCols=list(categorical_cols), outputCols=one_hot_cols, dropLast=False
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    )
    encoded = encoder.fit(raw_features).transform(raw_features)
    return assembler.transform(encoded).drop(
        *numeric_cols, *categorical_cols, *one_hot_cols
    )


def fit(features_df: DataFrame, target: str) -> LinearRegressionModel | None:
    """Fit a ridge regression to the SQL expression `target`, or return None for empty input."""
    if features_df.isEmpty():
        return None
    ridge = LinearRegression(solver="normal", regParam=_PENALTY)
    return ridge.fit(features_df.selectExpr("features", f"double({target}) AS label"))


def with_prediction(
    features_df: DataFrame, model: LinearRegressionModel | None, output_col: str
) -> DataFrame:
    """Add the model's prediction as `output_col`, or null if there is no model."""
    if model is None:
        return features_df.selectExpr("*", f"double(NULL) AS {output_col}")
    return model.transform(features_df).withColumnRenamed("prediction", output_col)
