"""Collaborative filtering on Spark: load ratings, factorise them, evaluate and recommend."""

import sys

from pyspark import cloudpickle

from tastegrid.model import AlsParams, Model

__all__ = ["AlsParams", "Model"]
__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
