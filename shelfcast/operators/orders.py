"""Aggregate raw order lines into daily series and summaries."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    lit,
    when,
    xxhash64,
)

from shelfcast.columns import DATE, LABEL, SERIES_KEYS, SERIES_DAY_KEYS, STORE_KEYS
from shelfcast.functions.numbers import finite_or_null
from shelfcast.functions.parsing import parse_epoch_millis_date
from shelfcast.operators.scope import Scope


def flatten_lines(order_items: DataFrame) -> DataFrame:
    """Add ``sku``, ``quantity`` and the UTC ``order_date``, which is null for invalid timestamps."""
    order_date = parse_epoch_millis_date(col("order_created_at"))
    return order_items.select(
        "*", "item.sku", "item.quantity", order_date.alias("order_date")
    )


def filter_order_lines_from_month(
    order_items: DataFrame, since: datetime.date
) -> DataFrame:
    """Return flattened order lines from the month partition containing ``since`` onwards.

    Order lines are partitioned by month, and Spark cannot prune partitions from a filter on the parsed timestamp.
    """
    first_month = f"{since.year:04d}{since.month:02d}"
    return flatten_lines(order_items.filter(col("created_at_ym") >= first_month))


def count_lines_by_day_and_sku(lines: DataFrame, scope: Scope) -> DataFrame:
    """Count in-scope order lines per day and SKU. Lines with an invalid timestamp are counted under a null date.

    If applying the scope requires a join, lines are pre-aggregated by store before the join.
    """
    group_keys = ["order_date", "sku"]
    if scope.is_listed:
        return scope.apply(lines).groupBy(group_keys).agg(count("*").alias("n_lines"))
    store_counts = lines.groupBy(*STORE_KEYS, *group_keys).agg(
        count("*").alias("n_lines")
    )
    return (
        scope.apply(store_counts)
        .groupBy(group_keys)
        .agg(F.sum("n_lines").alias("n_lines"))
    )


def count_daily_lines_by_sku(
    order_items: DataFrame, scope: Scope, since: datetime.date
) -> DataFrame:
    """Count order lines per day and SKU across in-scope stores from ``since`` onwards, sorted by date."""
    counts = count_lines_by_day_and_sku(
        filter_order_lines_from_month(order_items, since), scope
    )
    return counts.filter(col("order_date") >= since).orderBy("order_date", "sku")


def count_daily_lines_by_customer(order_items: DataFrame) -> DataFrame:
    """Count order lines per customer and day, returning the date as ``ds`` and the count as ``y``."""
    lines = flatten_lines(order_items).select(
        "customer_id", col("order_date").alias("ds")
    )
    return lines.dropna().groupBy("customer_id", "ds").agg(count("*").alias("y"))


def reconcile_with_sales(
    order_items: DataFrame, sales: DataFrame, since: datetime.date
) -> DataFrame:
    """Compare ordered units with recorded sales per series and day, after deduplicating order lines."""
    lines = (
        flatten_lines(order_items).drop("item").withColumnRenamed("order_date", DATE)
    )
    deduplicated_lines = lines.distinct().select(
        *SERIES_DAY_KEYS, lit(1).alias("line"), "quantity"
    )
    recorded_sales = sales.select(*SERIES_DAY_KEYS, finite_or_null(LABEL).alias(LABEL))
    return (
        deduplicated_lines.unionByName(recorded_sales, allowMissingColumns=True)
        .dropna(subset=SERIES_KEYS)
        .filter(col(DATE) >= since)
        .groupBy(SERIES_DAY_KEYS)
        .agg(
            count("line").alias("n_lines"),
            coalesce(F.sum("quantity"), lit(0)).alias("ordered_units"),
            avg(LABEL).alias(LABEL),
        )
        .withColumn("difference", col(LABEL) - col("ordered_units"))
    )


def estimate_cardinalities(order_items: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct order and series counts by customer and month, by customer, and by month.

    HyperLogLog sketches are built once at the finest grain, then merged for the other two. The
    standard error is about 1 / sqrt(2 ** sketch_bits), or 0.8% by default.
    """
    keys = ["customer_id", "created_at_ym"]
    series_id = when(
        col("store_id").isNotNull() & col("sku").isNotNull(), xxhash64(*SERIES_KEYS)
    )
    sketches = (
        flatten_lines(order_items.dropna(subset=keys))
        .groupBy(keys)
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("order_id", sketch_bits).alias("orders"),
            hll_sketch_agg(series_id, sketch_bits).alias("series"),
        )
    )

    def estimate_distinct(sketch_col: str) -> Column:
        # A sketch built by a single task gives an order-dependent estimate. After a self-union, the estimate
        # uses only the registers, making it independent of row order and partitioning.
        merged = hll_union_agg(sketch_col)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(
            f"approx_{sketch_col}"
        )

    grouped = sketches.groupingSets([keys, ["customer_id"], ["created_at_ym"]], *keys)
    totals = grouped.agg(
        F.sum("n_lines").alias("n_lines"),
        estimate_distinct("orders"),
        estimate_distinct("series"),
    )
    grain = when(isnull("customer_id"), "month").when(
        isnull("created_at_ym"), "customer"
    )
    return totals.select(grain.otherwise("customer_month").alias("grain"), "*")


def find_best_sellers(
    order_items: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the series that account for at least ``1 / share_denominator`` of all order lines.

    Counts are partially aggregated before the shuffle, so one scan gives exact results and a sketch would save little.
    """
    lines = flatten_lines(order_items).dropna(subset=SERIES_KEYS)
    counts = lines.groupBy(SERIES_KEYS).agg(count("*").alias("approx_lines"))
    with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("approx_lines")).scalar()
    )
    return with_total.filter(
        col("approx_lines") * share_denominator >= col("total_lines")
    )
