"""Monitoring and analytics for fleets of warehouse robots, built on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle functions that run in Python workers by value, so executors don't need this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
