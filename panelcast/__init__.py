"""Forecast many monthly series and train one classifier per data partition, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors only need numpy, pandas and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
