"""Ingest, store and validate daily stock prices, margin data and a course catalog on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so this package doesn't need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
