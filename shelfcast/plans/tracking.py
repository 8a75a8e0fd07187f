"""Run log and model registry queries that select, promote, audit and publish models."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    flatten,
    isnotnull,
    lit,
)

from shelfcast.columns import SERIES_KEYS
from shelfcast.jobs import promote
from shelfcast.jobs.publish import publish_current_models
from shelfcast.operators import registry, runs
from shelfcast.plans import inputs
from shelfcast.plans.inputs import LATEST_RETRAINING, RETRAINING_PREFIX
from shelfcast.sources.warehouse import Warehouse


def flatten_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the run log as a flat, typed table so that ``lookup`` reads only the requested experiment."""
    flat_runs_table = Warehouse.scratch(spark, "runs").table("flat_runs")
    flat_runs_table.replace(inputs.load_logged_runs(Warehouse.tuned(spark, data_dir)))
    return flat_runs_table.read()


def run_dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset versions that each experiment's runs and registered models were trained on."""
    source = Warehouse.tuned(spark, data_dir)
    dataset_versions = source.read("dataset_versions")
    return runs.build_dataset_lineage(
        inputs.load_logged_runs(source), source.read("model_registry"), dataset_versions
    )


def rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs within each experiment by ascending error."""
    return runs.rank_runs(inputs.load_logged_runs(Warehouse.tuned(spark, data_dir)))


def best_run_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the lowest error for each experiment, series and observed validation period."""
    return runs.fold_winners(inputs.load_logged_runs(Warehouse.tuned(spark, data_dir)))


def challengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate run for promotion and the mean best-per-fold error for each experiment and series."""
    return runs.challengers(best_run_per_fold(spark, data_dir))


def model_type_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold win rate and median error for each experiment and model type."""
    return runs.build_leaderboard(
        inputs.load_logged_runs(Warehouse.tuned(spark, data_dir))
    )


def compare_experiments(
    spark: SparkSession, data_dir: str, prefix: str = RETRAINING_PREFIX
) -> DataFrame:
    """Compare each series' mean best-per-fold error across consecutive retrainings to detect degradation."""
    retraining_runs = inputs.load_logged_runs(Warehouse.tuned(spark, data_dir)).filter(
        col("experiment").startswith(prefix)
    )
    return runs.compute_error_trend(
        runs.challengers(runs.fold_winners(retraining_runs))
    )


def annotate_chosen_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each series' challenger run with the mean best-per-fold error in a copy of the run log."""
    workspace = Warehouse.scratch(spark, "runs").copy_from(
        Warehouse.tuned(spark, data_dir), "run_log"
    )
    return promote.annotate_runs(workspace).select(
        "run_id",
        "experiment",
        runs.get_validation_error().alias("mape"),
        isnotnull("n_folds").alias("is_chosen"),
        "n_folds",
        "avg_mape",
    )


def promote_models(
    spark: SparkSession, data_dir: str, experiment: str = LATEST_RETRAINING
) -> DataFrame:
    """Promote an experiment in copies of the run log and registry, and return the comparison report."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "promotion").copy_from(
        source, "run_log", "model_registry"
    )
    return promote.promote_experiment(experiment, workspace)


def register_models(
    spark: SparkSession, data_dir: str, experiment: str = LATEST_RETRAINING
) -> DataFrame:
    """Register an experiment's first-time and improved models in a copy of the registry, and return all versions."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "registry").copy_from(source, "model_registry")
    existing_versions = workspace.read("model_registry")
    run_log = source.read("run_log")
    experiment_runs = run_log.filter(col("experiment") == experiment)
    new_versions = promote.register_versions(
        promote.compare_with_registry(experiment_runs, run_log, existing_versions),
        workspace,
    )
    return (
        existing_versions.withColumn("is_new", lit(False))
        .union(new_versions.withColumn("is_new", lit(True)))
        .drop("created_at")
    )


def replay_promotions(
    spark: SparkSession, data_dir: str, prefix: str = RETRAINING_PREFIX
) -> DataFrame:
    """Rebuild the registry from the run log by promoting each retraining in order, and return the decisions."""
    run_log = Warehouse.tuned(spark, data_dir).read("run_log")
    return promote.rebuild_registry(
        run_log, prefix, Warehouse.scratch(spark, "registry")
    )


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' current registered model with its source run and validation error."""
    source = Warehouse.tuned(spark, data_dir)
    return registry.current_models(
        source.read("model_registry"), inputs.load_logged_runs(source)
    )


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered model versions that cannot be looked up, compared or loaded."""
    source = Warehouse.tuned(spark, data_dir)
    model_versions = source.read("model_registry")
    model_store = source.read("model_store")
    return registry.audit_registry(
        model_versions, inputs.load_logged_runs(source), model_store
    )


def model_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and corrected sales days since each current model was trained, to prioritize retraining."""
    source = Warehouse.tuned(spark, data_dir)
    model_versions = source.read("model_registry")
    sales = source.read("daily_sales")
    return registry.compute_model_staleness(
        model_versions,
        inputs.load_logged_runs(source),
        sales,
        inputs.load_accepted_corrections(source),
    )


def publish_models(
    spark: SparkSession,
    data_dir: str,
    first_release: datetime.date = datetime.date(2025, 1, 1),
) -> DataFrame:
    """Publish the models as of ``first_release``, then the current ones, and return all published models."""
    source = Warehouse.tuned(spark, data_dir)
    target = Warehouse.scratch(spark, "published")
    publish_current_models(source, target, registered_before=first_release)
    publish_current_models(source, target)
    n_nodes = coalesce(array_size(flatten(array_compact("trees"))), lit(0)).cast("long")
    model_cols = [
        "model_version",
        "publish_round",
        "run_id",
        "model_type",
        "feature_cols",
        "intercept",
    ]
    return target.read("published_models").select(
        *SERIES_KEYS, *model_cols, n_nodes.alias("n_nodes")
    )
