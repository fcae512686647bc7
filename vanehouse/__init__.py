"""Vanehouse: a Spark warehouse for weather forecasts that are revised every day."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python helpers by value, so the package only needs to be installed
# where jobs are submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
