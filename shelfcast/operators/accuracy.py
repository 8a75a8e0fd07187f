"""Forecast accuracy metrics. Inputs contain the series keys, a date, actuals ``y`` and predictions ``yhat``."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from shelfcast.columns import DATE, SERIES_KEYS, STORE_KEYS
from shelfcast.functions import errors
from shelfcast.functions.dates import month_start, week_start
from shelfcast.functions.numbers import is_zero_sales
from shelfcast.operators.quality import grain


def filter_evaluable_rows(predictions: DataFrame) -> DataFrame:
    """Return the rows that have both an actual value and a prediction."""
    return predictions.dropna(subset=["y", "yhat"])


def monthly_errors(predictions: DataFrame) -> DataFrame:
    """Compute monthly errors per series. ``mape`` excludes zero-sales days; ``mape_with_zeros`` includes them."""
    is_zero = is_zero_sales("y")
    by_month = filter_evaluable_rows(predictions).groupBy(
        *SERIES_KEYS, month_start(DATE)
    )
    summary = by_month.agg(
        count("*").alias("n_rows"),
        count_if(is_zero).alias("n_zero"),
        errors.mse().alias("mse"),
        avg(when(~is_zero, errors.percentage_error())).alias("mape"),
    )
    return summary.withColumn(
        "mape_with_zeros", when(col("n_zero") > 0, math.inf).otherwise(col("mape"))
    )


def weekly_rollup(predictions: DataFrame) -> DataFrame:
    """Compute weekly totals per store, per customer and overall. Series are pre-aggregated before the rollup."""
    measures = {
        "total_y": col("y"),
        "total_yhat": col("yhat"),
        "total_abs_error": errors.absolute_error(),
    }
    by_week = filter_evaluable_rows(predictions).groupBy(*SERIES_KEYS, week_start(DATE))
    series_totals = by_week.agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    grouping_sets = [
        [*STORE_KEYS[:depth], "week_start"] for depth in range(len(STORE_KEYS) + 1)
    ]
    rolled_up = series_totals.groupingSets(
        grouping_sets, *STORE_KEYS, "week_start"
    ).agg(count("*").alias("n_series"), *(F.sum(name).alias(name) for name in measures))
    return rolled_up.select(grain(STORE_KEYS), "*")


def error_sums(predictions: DataFrame) -> DataFrame:
    """Compute error sums per series and model, as partial aggregates that can be merged across batches."""
    return predictions.groupBy(*SERIES_KEYS, "run_id").agg(
        count("*").alias("n_rows"),
        F.max(DATE).alias("last_dt"),
        F.sum(errors.squared_error()).alias("squared_error"),
        count(errors.percentage_error()).alias("n_nonzero"),
        F.sum(errors.percentage_error()).alias("percentage_error"),
    )


def errors_from_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge any number of ``error_sums`` results into mean errors per series and model."""
    return partial_sums.groupBy(*SERIES_KEYS, "run_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("last_dt").alias("last_dt"),
        (F.sum("squared_error") / F.sum("n_rows")).alias("mse"),
        try_divide(F.sum("percentage_error"), F.sum("n_nonzero")).alias("mape"),
    )
