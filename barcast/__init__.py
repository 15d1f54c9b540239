"""Spark jobs for forecasting returns across many tickers."""

import sys

from pyspark import cloudpickle

# Pickle Python UDFs by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
