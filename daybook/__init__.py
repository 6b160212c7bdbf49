"""Spark jobs for recurring operational records: price feeds, attendance and a pet registry."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their
# tasks, and the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
