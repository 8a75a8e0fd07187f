"""Exploratory analysis and data quality queries to run before training."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.columns import MEASURE_COLS, PANEL_COLS, PRICE_COLS, PROMOTION_COLS
from shelfcast.operators import demand, quality
from shelfcast.plans import inputs
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def compare_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare adjusted and recorded sales for each series and month."""
    return quality.compare_measures(
        inputs.load_filled_panel(Warehouse.tuned(spark, data_dir)).rows
    )


def zero_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel rows with zero recorded sales, which suggest stock-outs and break percentage error metrics."""
    return quality.find_zero_sales_rows(
        inputs.load_filled_panel(Warehouse.tuned(spark, data_dir))
    )


def rows_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel rows that still contain nulls after gap filling, with the affected column names."""
    return quality.find_incomplete_rows(
        inputs.load_filled_panel(Warehouse.tuned(spark, data_dir)).rows
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each panel column, before and after gap filling."""
    return quality.count_missing_values(
        inputs.load_observed_panel(Warehouse.tuned(spark, data_dir))
    )


def sales_gap_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing labels, to show how much of each series is imputed rather than observed."""
    return quality.find_label_gaps(
        inputs.load_observed_panel(Warehouse.tuned(spark, data_dir))
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the panel's counts and date ranges by series, store, customer and overall, and log its schema."""
    panel = inputs.load_filled_panel(Warehouse.tuned(spark, data_dir)).rows.select(
        PANEL_COLS
    )
    log.info(
        "Panel columns: %s",
        ", ".join(f"{name} {data_type}" for name, data_type in panel.dtypes),
    )
    return quality.profile(panel)


def calendar_sales_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' date overlap between calendar and sales, and the sales that preparation would drop."""
    source = Warehouse.tuned(spark, data_dir)
    return quality.compute_calendar_coverage(
        source.read("promo_calendar"), source.read("daily_sales")
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (series, date) keys in the daily tables, which would cause join fan-out in the panel."""
    source = Warehouse.tuned(spark, data_dir)
    audits = (
        quality.find_duplicate_days(source.read(table), value_cols).select(
            lit(table).alias("table_name"), "*"
        )
        for table, value_cols in {
            "promo_calendar": PROMOTION_COLS,
            "daily_sales": MEASURE_COLS,
            "daily_prices": PRICE_COLS,
        }.items()
    )
    return reduce(DataFrame.union, audits)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily sales quantiles per store and overall, to detect spikes."""
    return quality.estimate_sales_quantiles(
        Warehouse.tuned(spark, data_dir).read("daily_sales")
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' sales uplift over its non-promotional baseline, by promotion day type."""
    return demand.promotion_uplift(
        inputs.load_observed_panel(Warehouse.tuned(spark, data_dir)).rows
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each series."""
    source = Warehouse.tuned(spark, data_dir)
    return demand.price_elasticity(
        source.read("daily_sales"), source.read("daily_prices")
    )
