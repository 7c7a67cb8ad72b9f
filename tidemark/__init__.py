"""Incremental replication, file copying and typed CSV loading on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
