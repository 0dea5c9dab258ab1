"""Incremental topic clustering of text on Spark, with stable cluster ids."""

import sys

from pyspark import cloudpickle

from topictide.settings import FitRule, Limits

# Pickle this package by value so executors don't need it installed. They still need NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["FitRule", "Limits"]
