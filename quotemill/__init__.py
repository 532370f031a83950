"""Spark jobs that load polled market quotes into a validated warehouse table and analyse it."""

import sys

from pyspark import cloudpickle

# Pickle Python task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
