"""Taxi ride analytics on Spark: cleansing, trip speeds, popular places and accident alerts."""

import sys

from pyspark import cloudpickle

from curbflow.functions.grid import CITY, Grid
from curbflow.functions.times import SlidingWindow

__all__ = ["CITY", "Grid", "SlidingWindow"]

# Pickle the few functions that run in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
