"""End-to-end forecasting cycle: configure, prepare, backtest, promote, publish and score."""

import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfcast.columns import FOREST, SERIES_KEYS, TEST_PERIOD_COLS
from shelfcast.functions.naming import model_name
from shelfcast.functions.numbers import snap_to_zero
from shelfcast.jobs.backtest import run_backtest
from shelfcast.jobs.configure import configure_series
from shelfcast.jobs.prepare import prepare_panel
from shelfcast.jobs.promote import NoBestRunError, promote_experiment
from shelfcast.jobs.publish import newest_published, publish_current_models
from shelfcast.jobs.score import score_with_models
from shelfcast.models.catalog import ModelCatalog
from shelfcast.operators.registry import get_current_versions, get_tagged_versions
from shelfcast.operators.runs import FINISHED
from shelfcast.operators.series import SeriesFrame
from shelfcast.sources.warehouse import Source, Warehouse

log = logging.getLogger(__name__)


def run_cycle(
    source: Source,
    plan: DataFrame,
    experiment: str,
    cutoff: datetime.date,
    warehouse: Warehouse,
    model_types: Sequence[str] = (FOREST,),
    catalog: ModelCatalog = ModelCatalog.standard(),
) -> DataFrame:
    """Run the six stages, each reading upstream outputs from ``warehouse``, and return ``cycle_summary``.

    Writes are idempotent, keyed by a commit label of experiment and stage. Rerunning an experiment resumes
    from the first incomplete stage, and a new experiment name starts a new cycle.
    """

    def run_backtest_stage(warehouse: Warehouse) -> None:
        run_backtest(
            experiment, plan, warehouse.read("series_config"), warehouse, catalog
        )

    def run_score_stage(warehouse: Warehouse) -> None:
        models_df = newest_published(warehouse.read("published_models"))
        score_with_models(
            SeriesFrame.measure(warehouse.read("panel")),
            models_df,
            warehouse.table("predictions"),
        )

    # Each stage lists the tables it writes last, whose commits mark the stage as complete.
    stages: list[tuple[str, list[str], Callable[[Warehouse], object]]] = [
        (
            "configure",
            ["series_config"],
            lambda wh: configure_series(source, plan, wh, model_types),
        ),
        ("prepare", ["panel_csv"], lambda wh: prepare_panel(source, plan, cutoff, wh)),
        ("backtest", ["run_log"], run_backtest_stage),
        (
            "promote",
            ["model_registry"],
            lambda wh: promote_experiment(experiment, wh, finished_only=True),
        ),
        (
            "publish",
            ["published_models", "unstored_versions"],
            lambda wh: publish_current_models(wh, wh),
        ),
        ("score", ["predictions"], run_score_stage),
    ]
    try:
        for stage_name, final_tables, run_stage in stages:
            stage_warehouse = warehouse.once(f"{experiment}/{stage_name}")
            if all(
                stage_warehouse.table(table_name).labelled_commit()
                for table_name in final_tables
            ):
                log.info("Stage %s of %r is already finished", stage_name, experiment)
            else:
                log.info("Running stage %s of %r", stage_name, experiment)
                run_stage(stage_warehouse)
    except NoBestRunError:
        log.warning(
            "No task of %r could be fitted, so the models and predictions stay as they are",
            experiment,
        )
    return cycle_summary(experiment, warehouse)


def cycle_summary(experiment: str, warehouse: Warehouse) -> DataFrame:
    """Return each registered series' current version, finished run count in the experiment and prediction totals."""
    run_log_df = warehouse.table("run_log").read()
    run_metrics_df = run_log_df.select(
        "run_id",
        snap_to_zero("avg_mape").alias("new_metric"),
        *(
            col(f"params.{name}").try_cast("date").alias(name)
            for name in TEST_PERIOD_COLS
        ),
    )
    run_counts_df = (
        run_log_df.filter(
            (col("experiment") == experiment) & (col("status") == FINISHED)
        )
        .groupBy([f"params.{key}" for key in SERIES_KEYS])
        .agg(count("*").alias("n_runs"))
    )
    predictions = warehouse.table("predictions").read().groupBy(SERIES_KEYS)
    totals_df = predictions.agg(
        count("yhat").alias("n_scored"), snap_to_zero(F.sum("yhat")).alias("total_yhat")
    )
    return (
        get_current_versions(
            get_tagged_versions(warehouse.table("model_registry").read())
        )
        .join(run_metrics_df, "run_id", "left")
        .join(run_counts_df, SERIES_KEYS, "left")
        .join(totals_df, SERIES_KEYS, "left")
        .fillna(0, ["n_runs", "n_scored"])
        .withColumn("model_name", model_name())
        .select(
            *SERIES_KEYS,
            "model_name",
            "model_version",
            "n_runs",
            "new_metric",
            *TEST_PERIOD_COLS,
            "n_scored",
            "total_yhat",
        )
    )
