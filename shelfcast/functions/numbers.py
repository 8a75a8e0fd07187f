"""Helpers for missing values and rounding error in floating-point columns."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, when

NOISE_TOLERANCE = 1e-6
ZERO_SALES_TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. NaN also fails the check because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def finite_columns(col_names: Iterable[str]) -> dict[str, Column]:
    return {name: finite_or_null(name) for name in col_names}


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return nanvl(value, lit(None).cast("double"))


def snap_to_zero(value: Column | str) -> Column:
    """Replace values small enough to be floating-point rounding error with 0."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < NOISE_TOLERANCE, 0.0).otherwise(value)


def is_zero_sales(units: Column | str) -> Column:
    """Check whether sales are zero, allowing for rounding error in imputed values."""
    return F.abs(units) < ZERO_SALES_TOLERANCE
