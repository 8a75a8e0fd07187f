"""Backtesting, forecasting and model analysis queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.columns import (
    BUILT_IN_TYPES,
    DATE,
    FOLD_KEYS,
    FOREST,
    LINEAR,
    SEASONAL,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TASK_KEYS,
    VALIDATION_WINDOW_COLS,
)
from shelfcast.functions.numbers import snap_to_zero
from shelfcast.jobs import backtest, cycle, forecast, tune
from shelfcast.jobs.preparations import backtest_with_preparations
from shelfcast.jobs.prepare import preparation_settings, refresh_panel
from shelfcast.jobs.reproduce import reproduce_experiment
from shelfcast.models.catalog import ModelCatalog
from shelfcast.models.runner import OK
from shelfcast.operators import fitting, forecasting, orders, regression
from shelfcast.operators.dispatch import with_estimator
from shelfcast.operators.global_forest import global_forest_backtest
from shelfcast.operators.splits import select_complete_rows
from shelfcast.plans import inputs
from shelfcast.plans.inputs import CUTOFF
from shelfcast.session import materialize
from shelfcast.sources.snapshots import PanelArchive
from shelfcast.sources.warehouse import Warehouse

STANDARD_CATALOG = ModelCatalog.standard()


def _with_saved_panel(source: Warehouse, only: DataFrame | None = None) -> Warehouse:
    workspace = Warehouse.scratch(source.spark, "experiment")
    workspace.table("panel").replace(
        inputs.load_filled_panel(source, only).rows, preparation_settings(CUTOFF)
    )
    return workspace


def backtest_experiment(
    spark: SparkSession, data_dir: str, experiment: str = "backtest"
) -> DataFrame:
    """Fit, score, log and save a model for every planned series, validation window and model type."""
    source = Warehouse.tuned(spark, data_dir)
    plan = source.read("experiment_plan")
    config = source.read("series_config")
    return backtest.run_backtest(experiment, plan, config, _with_saved_panel(source))


def resume_backtest(
    spark: SparkSession, data_dir: str, experiment: str = inputs.LATEST_RETRAINING
) -> DataFrame:
    """Resume an experiment in a copy of the run log, keeping completed runs and fitting only the remaining tasks."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = _with_saved_panel(source).copy_from(source, "run_log")
    return backtest.resume_backtest(
        experiment,
        source.read("experiment_plan"),
        source.read("series_config"),
        workspace,
    )


def backtest_with_own_preparation(
    spark: SparkSession, data_dir: str, experiment: str = "backtest"
) -> DataFrame:
    """Backtest each series with its configured preprocessing, using every added column as a feature."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "experiment")
    panels = inputs.get_planned_panels(source)
    tasks = inputs.load_planned_tasks(source)
    config = source.read("series_config")
    runs = backtest_with_preparations(
        experiment, panels, tasks, config, CUTOFF, workspace, inputs.SITE_PREPARATIONS
    )
    return runs.drop("run_id")


def reproduce_runs(
    spark: SparkSession, data_dir: str, experiment: str = "backtest"
) -> DataFrame:
    """Run a backtest, apply sales corrections, and refit every run on both its logged panel and the corrected one."""
    source = Warehouse.tuned(spark, data_dir)
    plan = source.read("experiment_plan")
    workspace = _with_saved_panel(source)
    PanelArchive(workspace).commit(workspace.table("panel"))
    backtest.run_backtest(experiment, plan, source.read("series_config"), workspace)
    refresh_panel(source, plan, inputs.load_accepted_corrections(source), workspace)
    PanelArchive(workspace).commit(workspace.table("panel"))
    return reproduce_experiment(experiment, workspace).drop("run_id", "problem")


def save_and_reload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backtest, reload the saved models, and verify that their predictions are unchanged."""
    source = Warehouse.tuned(spark, data_dir)
    experiment = backtest.Experiment.on_saved_panel(
        "backtest", _with_saved_panel(source)
    )
    return experiment.verify_models(
        experiment.run(inputs.load_planned_tasks(source), STANDARD_CATALOG)
    )


def _get_validation_predictions(
    spark: SparkSession, data_dir: str, model_type: str
) -> DataFrame:
    source = Warehouse.tuned(spark, data_dir)
    catalog = ModelCatalog({model_type: STANDARD_CATALOG.named[model_type]})
    tasks = materialize(inputs.load_planned_tasks(source, model_type))
    fit_results = fitting.fit_tasks(
        select_complete_rows(inputs.load_filled_panel(source, only=tasks)),
        tasks,
        catalog,
    )
    return fit_results.predictions.select(*FOLD_KEYS, "row_no", DATE, "y", "yhat")


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation predictions for every fold configured with a linear model."""
    return _get_validation_predictions(spark, data_dir, LINEAR).withColumn(
        "yhat", snap_to_zero("yhat")
    )


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation predictions for every fold configured with a random forest."""
    return _get_validation_predictions(spark, data_dir, FOREST)


def forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation predictions for every fold configured with a trend and seasonality model."""
    return _get_validation_predictions(spark, data_dir, SEASONAL)


def forecast_custom_models(
    spark: SparkSession, data_dir: str, catalog: ModelCatalog = STANDARD_CATALOG
) -> DataFrame:
    """Run and log tasks whose model type is not built in. Pass user-defined models in ``catalog``."""
    source = Warehouse.tuned(spark, data_dir)
    tasks = materialize(
        inputs.load_planned_tasks(source).filter(
            ~col("model_type").isin(*BUILT_IN_TYPES)
        )
    )
    experiment = backtest.Experiment.on_saved_panel(
        "custom-models", _with_saved_panel(source, only=tasks)
    )
    result_cols = {
        "logged_type": col("chosen.logged_type"),
        "n_val": col("n_val"),
        "mse": col("mse"),
    }
    success_only_cols = (
        when(col("status") == OK, column).alias(name)
        for name, column in result_cols.items()
    )
    return with_estimator(experiment.run(tasks, catalog), catalog).select(
        *TASK_KEYS, "status", *success_only_cols
    )


def forecast_pooled_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear model per SKU, pooling its history across all stores."""
    source = Warehouse.tuned(spark, data_dir)
    folds = materialize(
        inputs.load_planned_tasks(source, LINEAR)
        .select("sku", *VALIDATION_WINDOW_COLS)
        .distinct()
    )
    return regression.run_pooled_backtest(
        select_complete_rows(inputs.load_filled_panel(source, only=folds)).rows, folds
    )


def forecast_global_forest(
    spark: SparkSession,
    data_dir: str,
    val_start: datetime.date = datetime.date(2024, 9, 1),
    val_end: datetime.date = datetime.date(2024, 12, 1),
) -> DataFrame:
    """Return validation predictions from a global random forest, which also covers new and short series."""
    complete_rows = select_complete_rows(
        inputs.load_filled_panel(Warehouse.tuned(spark, data_dir))
    ).rows
    return global_forest_backtest(complete_rows, val_start, val_end).select(
        *SERIES_KEYS, "row_no", DATE, "y", "yhat"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's contribution to each linear backtest, exposing target leakage from same-day sales."""
    source = Warehouse.tuned(spark, data_dir)
    folds = inputs.load_planned_folds(source, LINEAR)
    return forecasting.feature_ablation(
        inputs.load_filled_panel(source, only=folds), folds
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    first_month: datetime.date = datetime.date(2024, 2, 1),
    n_months: int = 12,
) -> DataFrame:
    """Run a monthly expanding-window linear backtest for each series to track errors over time."""
    source = Warehouse.tuned(spark, data_dir)
    runs = forecasting.rolling_origin(
        inputs.load_filled_panel(source),
        inputs.load_panel_series(source),
        first_month,
        n_months,
    )
    return runs.select(*SERIES_KEYS, "val_start", "n_train", "n_val", "mse", "mape")


def tune_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune depth, leaf size and tree count for each series configured with a random forest."""
    source = Warehouse.tuned(spark, data_dir)
    return tune.tune_forests(
        "forest-search",
        inputs.load_planned_folds(source, FOREST),
        _with_saved_panel(source),
    )


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and magnitudes of the trend changepoints that the seasonal model detects in each series."""
    source = Warehouse.tuned(spark, data_dir)
    return forecasting.trend_changepoints(
        inputs.load_filled_panel(source), inputs.load_panel_series(source)
    )


def forecast_upcoming_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and save forecasts from the cutoff onward using a linear model fitted on each series' full history."""
    source = Warehouse.tuned(spark, data_dir)
    output = Warehouse.scratch(spark, "forecasts")
    forecasts = forecast.forecast_linear_ahead(
        source, source.read("experiment_plan"), CUTOFF, output
    )
    return forecasts.select(*SERIES_DAY_KEYS, "n_train", "yhat")


def forecast_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and save forecasts from the cutoff onward using the best model type from each series' backtest."""
    source = Warehouse.tuned(spark, data_dir)
    plan = source.read("experiment_plan")
    config = source.read("series_config")
    forecasts = forecast.forecast_best_ahead(
        source, plan, config, CUTOFF, Warehouse.scratch(spark, "forecasts")
    )
    return forecasts.select(*SERIES_DAY_KEYS, "model_type", "backtest_mse", "yhat")


def order_volume_forecast(
    spark: SparkSession, data_dir: str, n_test: int = 5
) -> DataFrame:
    """Predict each customer's last ``n_test`` daily order totals from the trend and seasonality of earlier days."""
    daily_totals = orders.count_daily_lines_by_customer(
        Warehouse.tuned(spark, data_dir).read("order_items")
    )
    return forecasting.forecast_order_volume(
        daily_totals.filter(col("ds") >= inputs.ORDER_HISTORY_START), n_test
    )


def forecast_cycle(
    spark: SparkSession, data_dir: str, experiment: str = "backtest"
) -> DataFrame:
    """Configure, prepare, backtest, promote, publish and score with linear models, starting from an empty workspace."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "cycle")
    return cycle.run_cycle(
        source, source.read("experiment_plan"), experiment, CUTOFF, workspace, [LINEAR]
    )
