"""Streaming jobs for order lines."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import SERIES_KEYS, STORE_KEYS
from shelfcast.operators.narrowing import KeySet
from shelfcast.operators.orders import flatten_lines, filter_order_lines_from_month
from shelfcast.operators.scope import Scope
from shelfcast.operators.tasks import default_settings
from shelfcast.session import materialize
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.batches import for_each_batch


def count_order_lines(
    order_items: DataFrame,
    scope: Scope,
    since: datetime.date,
    work: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain total and distinct order line counts per day and SKU in ``order_counts``.

    A line can be redelivered at any time, so its ID stays in the state store indefinitely. State is partitioned
    by line rather than by SKU, so best sellers do not cause skew.
    """
    group_keys = ["order_date", "sku"]
    line_id = struct("order_id", "line_no")
    lines = filter_order_lines_from_month(order_items, since).filter(
        col("order_date") >= since
    )
    lines = scope.apply(
        lines.select(*STORE_KEYS, *group_keys, line_id.alias("line"))
    ).withColumn("batch", current_timestamp())
    # Count each line under its own ID, and under a null ID that holds the total for its day and SKU.
    counts = lines.withColumn("line", explode(array("line", lit(None)))).groupBy(
        *group_keys, "line"
    )
    counts = counts.agg(
        count("*").alias("n_lines"), (F.min("batch") == F.max("batch")).alias("is_new")
    )

    def upsert_counts(updates: DataFrame, work: Warehouse) -> None:
        table = work.table("order_counts")
        new_line_flag = (isnotnull("line") & col("is_new")).cast("long")
        existing_counts = (
            table.read(KeySet.of(updates.select("order_date")).around)
            if table.exists()
            else table.read()
        )
        totals = existing_counts.union(
            updates.select(*group_keys, "n_lines", new_line_flag)
        ).groupBy(group_keys)
        totals = totals.agg(F.max("n_lines"), F.sum("n_unique_lines"), count("*")).toDF(
            *existing_counts.columns, "n_parts"
        )
        # Upsert only changed (day, SKU) groups, which have at least two rows: the total and one line.
        table.merge(totals.filter(col("n_parts") > 1))

    return for_each_batch(counts, "order_counts", work, upsert_counts, interval)


def configure_new_series(
    order_items: DataFrame,
    config: DataFrame,
    scope: Scope,
    work: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert default settings into ``new_series_config`` for series that have orders but are not in ``config``."""
    lines = flatten_lines(order_items).dropna(subset=SERIES_KEYS)
    configured_series = materialize(config.select(SERIES_KEYS).distinct())
    first_orders = lines.groupBy(SERIES_KEYS).agg(
        F.min("order_date").alias("first_order_date")
    )

    def upsert_default_config(updates: DataFrame, work: Warehouse) -> None:
        new_series = scope.apply(updates).join(
            configured_series, SERIES_KEYS, "left_anti"
        )
        work.table("new_series_config").merge(
            new_series.withColumns(default_settings())
        )

    return for_each_batch(
        first_orders, "new_series_config", work, upsert_default_config, interval
    )
