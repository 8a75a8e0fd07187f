"""Queries for the series configuration, the experiment plan and the resulting tasks."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.jobs import configure
from shelfcast.operators import tasks
from shelfcast.plans import inputs
from shelfcast.session import run_concurrently, new_scratch_path
from shelfcast.sources import config_files
from shelfcast.sources.warehouse import Warehouse


def generate_series_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a default model configuration for every item in the planned stores."""
    source = Warehouse.tuned(spark, data_dir)
    return configure.configure_series(
        source, source.read("experiment_plan"), Warehouse.scratch(spark, "config")
    )


def merge_series_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the configuration from the item master, preserving manually edited model lists."""
    source = Warehouse.tuned(spark, data_dir)
    plan = source.read("experiment_plan")
    edited_config = source.read("series_config")
    return configure.refresh_config(
        source, plan, edited_config, Warehouse.scratch(spark, "config")
    )


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured series selected by the plan, with their model types and preparation."""
    source = Warehouse.tuned(spark, data_dir)
    return tasks.get_selected_series(
        source.read("experiment_plan"), source.read("series_config")
    )


def task_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of series, validation window and model type that an experiment would fit."""
    return inputs.load_planned_tasks(Warehouse.tuned(spark, data_dir))


def plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each planned store, count the entries that would select nothing or fail."""
    source = Warehouse.tuned(spark, data_dir)
    return tasks.audit_plan(
        source.read("experiment_plan"), source.read("series_config")
    )


def load_config_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the plan and configuration through each file format, and return the task grid per format."""
    source = Warehouse.tuned(spark, data_dir)
    output_dir = new_scratch_path(spark, "config-files")
    plan = source.read("experiment_plan")
    config = source.read("series_config")

    def build_round_trip_grid(file_format: str) -> DataFrame:
        plan_dir = f"{output_dir}/{file_format}/plan"
        config_dir = f"{output_dir}/{file_format}/series"
        config_files.write_plan(plan, plan_dir, file_format)
        config_files.write_series_config(config, config_dir, file_format)
        grid = tasks.build_task_grid(
            config_files.read_plan(spark, plan_dir, file_format),
            config_files.read_series_config(spark, config_dir, file_format),
        )
        return grid.select(lit(file_format).alias("file_format"), "*")

    jobs = (
        partial(build_round_trip_grid, file_format)
        for file_format in config_files.FILE_FORMATS
    )
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))
