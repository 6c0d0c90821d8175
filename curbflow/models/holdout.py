"""Time-based train/test split that holds out the last day to evaluate models on unseen data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbflow.functions.times import DAY, utc_day


@dataclass(frozen=True)
class Holdout:
    """A cutoff, in UTC days since the epoch, that splits rows into training and holdout sets."""

    day: int

    @classmethod
    def last_day(cls, df: DataFrame, time_col: str = "start_time") -> Holdout:
        """Create a split that holds out the latest day in `df`."""
        return cls(df.selectExpr(f"coalesce(max({utc_day(time_col)}), 0)").first()[0])

    @property
    def start(self) -> str:
        """The start of the cutoff day, as a SQL timestamp expression."""
        return f"timestamp_micros({self.day * DAY}L)"

    def past(self, df: DataFrame, time_col: str = "start_time") -> DataFrame:
        return df.filter(f"{time_col} < {self.start}")

    def held_out(self, df: DataFrame, time_col: str = "start_time") -> DataFrame:
        return df.filter(f"{time_col} >= {self.start}")
