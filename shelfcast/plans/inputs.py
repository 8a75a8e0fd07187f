"""Settings and input loaders shared by the queries."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.columns import SERIES_KEYS
from shelfcast.jobs.preparations import PREPARATIONS, Panels, Preparation
from shelfcast.operators import corrections, panel, runs, tasks
from shelfcast.operators.scope import Scope
from shelfcast.operators.series import SeriesFrame
from shelfcast.session import materialize
from shelfcast.sources.warehouse import Warehouse

CUTOFF = datetime.date(2025, 2, 1)
ORDER_HISTORY_START = datetime.date(2025, 1, 1)
RETRAINING_PREFIX = "retrain-"
LATEST_RETRAINING = "retrain-2025-02"

# The built-in preparations, plus a legacy one for series still configured to fill gaps across the whole table.
SITE_PREPARATIONS = {**PREPARATIONS, "legacy_prep.py": Preparation(fill="table")}


def get_planned_scope(source: Warehouse) -> Scope:
    """Return the scope of customers and stores in the experiment plan."""
    return Scope.of_plan(source.read("experiment_plan"))


def get_planned_panels(source: Warehouse) -> Panels:
    """Return a panel builder for the planned stores that applies each series' configured preparation."""
    return Panels(source, get_planned_scope(source))


def load_observed_panel(
    source: Warehouse, only: DataFrame | None = None
) -> SeriesFrame:
    """Load the panel before gap filling, optionally filtered to the series whose keys appear in ``only``."""
    scope = get_planned_scope(source)
    if only is not None:
        scope = scope.narrowed_to(
            only.select([key for key in SERIES_KEYS if key in only.columns])
        )
    return panel.build_observed_panel(
        source.read("promo_calendar"), source.read("daily_sales"), scope, CUTOFF
    )


def load_filled_panel(source: Warehouse, only: DataFrame | None = None) -> SeriesFrame:
    """Load the panel with gaps filled within each series. See ``load_observed_panel`` for ``only``."""
    return panel.fill_within_series(load_observed_panel(source, only))


def load_panel_series(source: Warehouse) -> DataFrame:
    """Load the keys of the series in the panel."""
    return panel.get_panel_series(
        source.read("promo_calendar"), get_planned_scope(source), CUTOFF
    )


def load_planned_tasks(source: Warehouse, model_type: str | None = None) -> DataFrame:
    """Load the plan's task grid, optionally filtered by model type."""
    grid = tasks.build_task_grid(
        source.read("experiment_plan"), source.read("series_config")
    )
    return grid.filter(col("model_type") == model_type) if model_type else grid


def load_planned_folds(source: Warehouse, model_type: str | None = None) -> DataFrame:
    """Load the folds of the planned tasks, materialized because every query uses them more than once."""
    return materialize(tasks.get_task_folds(load_planned_tasks(source), model_type))


def load_logged_runs(source: Warehouse) -> DataFrame:
    """Load the run log as a flat, typed table."""
    return runs.flatten_runs(source.read("run_log"))


def load_accepted_corrections(source: Warehouse) -> DataFrame:
    """Load the sales extract rows that pass validation."""
    return corrections.accepted_rows(
        corrections.parse_extract(source.read("sales_extract"))
    )
