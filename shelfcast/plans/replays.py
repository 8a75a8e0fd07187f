"""Replay stored tables through the streaming jobs in micro-batches. Each query returns its job's output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import MEASURE_COLS, SERIES_DAY_KEYS
from shelfcast.jobs.extract import ORDERS_SINCE
from shelfcast.jobs.score import current_stored_models
from shelfcast.plans.inputs import CUTOFF, get_planned_scope
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import orders, sales, tracking
from shelfcast.streaming.batches import replay_table


def stream_daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily order counts per SKU, handling late and duplicate order lines."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "order-counts")
    order_stream = replay_table(source, "order_items")
    orders.count_order_lines(
        order_stream, get_planned_scope(source), ORDERS_SINCE, workspace
    ).awaitTermination()
    return workspace.table("order_counts").read()


def stream_new_series_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a default configuration for each new series when its first order line arrives."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "new-series")
    order_stream = replay_table(source, "order_items")
    config = source.read("series_config")
    orders.configure_new_series(
        order_stream, config, get_planned_scope(source), workspace
    ).awaitTermination()
    return workspace.table("new_series_config").read()


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming corrections and upsert them into a copy of the daily sales table."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "sales").copy_from(source, "daily_sales")
    sales.merge_corrections(
        replay_table(source, "sales_extract"), workspace
    ).awaitTermination()
    return workspace.read("daily_sales").select(
        *SERIES_DAY_KEYS, *MEASURE_COLS, "extract_id"
    )


def stream_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gap-filled training panel as daily sales arrive."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "panel")
    sales_stream = replay_table(source, "daily_sales")
    calendar = source.read("promo_calendar")
    sales.maintain_panel(
        sales_stream, calendar, get_planned_scope(source), CUTOFF, workspace
    ).awaitTermination()
    return workspace.table("panel").read()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running errors of each series' current model on incoming sales dated on or after the cutoff."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "errors")
    models = current_stored_models(
        source.read("model_registry"), source.read("model_store")
    )
    sales_stream = replay_table(source, "daily_sales")
    calendar = source.read("promo_calendar")
    sales.track_errors(
        sales_stream, calendar, models, CUTOFF, workspace
    ).awaitTermination()
    return sales.compute_running_errors(workspace)


def stream_challengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' challenger and mean best-per-fold error as runs are logged."""
    workspace = Warehouse.scratch(spark, "challengers")
    tracking.track_challengers(
        replay_table(Warehouse.tuned(spark, data_dir), "run_log"), workspace
    ).awaitTermination()
    return workspace.table("challengers").read()


def stream_publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish model versions as they are registered and maintain a pointer to the latest one per series."""
    source = Warehouse.tuned(spark, data_dir)
    target = Warehouse.scratch(spark, "published")
    tracking.publish_versions(
        replay_table(source, "model_registry"), source, target
    ).awaitTermination()
    return target.table("model_pointers").read()
