"""Retail demand forecasting across all products and stores on Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize estimators by value in task closures so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
