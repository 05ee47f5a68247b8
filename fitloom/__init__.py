"""Tabular machine learning on Spark: load, encode, split, train, tune, score and evaluate."""

import sys

from pyspark import cloudpickle

# Pickle task-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
