"""Pre-open range and direction forecasts for many market series at once, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. They still need NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
