"""Forecast error metrics over the columns ``y`` (actual) and ``yhat`` (predicted)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide


def absolute_error() -> Column:
    return F.abs(col("y") - col("yhat"))


def squared_error() -> Column:
    return F.pow(absolute_error(), 2)


def percentage_error() -> Column:
    """Return the absolute error as a percentage of the actual, or null if the actual is 0."""
    return 100 * try_divide(absolute_error(), F.abs("y"))


def mse() -> Column:
    return avg(squared_error())


def mape() -> Column:
    """Return the mean absolute percentage error over nonzero actuals, or null if there are none."""
    return avg(percentage_error())
