"""Promotion uplift and price elasticity of demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    ln,
    regr_intercept,
    regr_slope,
    when,
)

from shelfcast.columns import LABEL, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.numbers import ZERO_SALES_TOLERANCE, snap_to_zero, is_finite


def promotion_uplift(observed_sales: DataFrame) -> DataFrame:
    """Compare observed sales on promotion days with the series' non-promotion mean for the same weekday."""
    is_promoted = col("promotion_target_day") == 1
    is_baseline = (col("promotion_target_day") == 0) & (col("promotion_day_type") == 0)
    day_type_sales = (
        observed_sales.dropna(subset=[LABEL, "promotion_day_type"])
        .filter(is_promoted | is_baseline)
        .groupBy(*SERIES_KEYS, "weekday", "promotion_target_day", "promotion_day_type")
        .agg(count("*").alias("n_rows"), F.sum(LABEL).alias("sales"))
    )
    baseline_mean = when(is_baseline, col("sales") / col("n_rows"))
    totals = (
        day_type_sales.withColumn(
            "baseline",
            F.max(baseline_mean).over(Window.partitionBy(*SERIES_KEYS, "weekday")),
        )
        .filter(is_promoted & isnotnull("baseline"))
        .groupBy(*SERIES_KEYS, "promotion_day_type")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("sales").alias("total_sales"),
            F.sum(col("baseline") * col("n_rows")).alias("total_baseline"),
        )
    )
    ratio = when(
        col("total_baseline") > ZERO_SALES_TOLERANCE,
        col("total_sales") / col("total_baseline"),
    )
    return totals.withColumn("uplift_ratio", ratio)


def price_elasticity(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(units) on ln(price) for each series whose price has varied."""
    valid_sales = sales.filter(is_finite(LABEL)).select(*SERIES_DAY_KEYS, LABEL)
    valid_prices = prices.filter(is_finite("today_price")).select(
        *SERIES_DAY_KEYS, "today_price"
    )
    daily_sales = (
        valid_sales.unionByName(valid_prices, allowMissingColumns=True)
        .dropna(subset=SERIES_DAY_KEYS)
        .groupBy(SERIES_DAY_KEYS)
        .agg(avg(LABEL).alias("units"), F.min("today_price").alias("price"))
        .filter((col("units") > 0) & (col("price") > 0))
    )
    regressions = daily_sales.groupBy(SERIES_KEYS).agg(
        count("*").alias("n_days"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        snap_to_zero(regr_slope(ln("units"), ln("price"))).alias("elasticity"),
        snap_to_zero(regr_intercept(ln("units"), ln("price"))).alias("intercept"),
    )
    return regressions.filter(col("min_price") < col("max_price"))
