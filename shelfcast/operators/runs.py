"""Run log queries: flattened runs, rankings, fold winners and the challenger for each series."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    nanvl,
    struct,
    unix_date,
)

from shelfcast.columns import SERIES_KEYS, TEST_PERIOD_COLS
from shelfcast.functions.naming import content_path, model_name, model_uri
from shelfcast.functions.numbers import finite_or_null, is_finite, nan_to_null
from shelfcast.functions.parsing import parse_iso_date
from shelfcast.operators.ordering import LargeGroups
from shelfcast.sources.schemas import RUN_DATE_COLUMNS, RUN_STRING_COLUMNS

FINISHED = "FINISHED"
FAILED = "FAILED"
# A run whose model was evaluated but not saved. It is never promoted and does not mark its task as complete.
TRIAL = "TRIAL"

# Maps each validation metric to its column path in the run log.
METRICS = {"mape": "metrics.mape", "mse": "mse"}

# Runs are compared within their observed validation period, regardless of the planned window.
OBSERVED_FOLD_KEYS = ["experiment", *SERIES_KEYS, *TEST_PERIOD_COLS]


def get_validation_error(metric: str = "mape") -> Column:
    """Return a run's validation error, or null if it is missing or NaN."""
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; use one of {sorted(METRICS)}")
    return nan_to_null(METRICS[metric])


def flatten_runs(run_log: DataFrame, metric: str = "mape") -> DataFrame:
    """Flatten run parameters and the selected metric into typed columns, and add the model name and URI.

    All rankings use the ``mape`` column. To rank by another error, pass it as ``metric`` to alias it to ``mape``.
    """
    flattened = run_log.select(
        "run_id",
        "experiment",
        "status",
        "start_time",
        *(f"params.{name}" for name in RUN_STRING_COLUMNS),
        *(
            parse_iso_date(col(f"params.{name}")).alias(name)
            for name in RUN_DATE_COLUMNS
        ),
        get_validation_error(metric).alias("mape"),
    )
    return flattened.withColumns({"model_name": model_name(), "model_uri": model_uri()})


def rank_runs(runs: DataFrame) -> DataFrame:
    """Rank each experiment's runs from best to worst. Handles skew, as one experiment can hold most runs."""
    run_metrics = runs.select("run_id", "experiment", "model_type", "mape")
    sort_cols = [asc_nulls_last("mape"), "run_id"]
    return LargeGroups(["experiment"]).numbered(
        run_metrics, sort_cols, "run_rank", ties=False
    )


def _run_sort_key() -> Column:
    """Build a struct that sorts runs by ascending error (nulls last), then by run ID."""
    return struct(isnull("mape").alias("unscored"), "mape", "run_id", "model_type")


def fold_winners(runs: DataFrame) -> DataFrame:
    """Return the best run per experiment, series and observed validation period. Supports streaming input."""
    folds = runs.dropna(subset=OBSERVED_FOLD_KEYS).groupBy(OBSERVED_FOLD_KEYS)
    winners = folds.agg(
        F.min(_run_sort_key()).alias("best"), count("*").alias("n_runs")
    )
    return winners.select(
        *OBSERVED_FOLD_KEYS, "best.run_id", "best.model_type", "best.mape", "n_runs"
    )


def challengers(winners: DataFrame) -> DataFrame:
    """Return the latest fold's winner and the mean error of all fold winners, per experiment and series."""
    earliest_start = (-unix_date("test_start_dt")).alias("earliest_start")
    summary = winners.groupBy("experiment", *SERIES_KEYS).agg(
        count("*").alias("n_folds"),
        nanvl(avg("mape"), lit(math.inf)).alias("avg_mape"),
        F.max(struct("test_end_dt", earliest_start, "run_id", "model_type")).alias(
            "chosen"
        ),
    )
    challenger_cols = ["chosen.run_id", "chosen.model_type", "chosen.test_end_dt"]
    return summary.select(
        "experiment", *SERIES_KEYS, "n_folds", "avg_mape", *challenger_cols
    )


def build_annotation_updates(
    run_log: DataFrame, challenger_runs: DataFrame
) -> DataFrame:
    """Return the changed log rows, with ``n_folds`` and ``avg_mape`` set on challengers and cleared elsewhere."""
    targets = challenger_runs.select(
        "run_id", col("n_folds").alias("new_folds"), col("avg_mape").alias("new_mape")
    )
    is_current = col("n_folds").eqNullSafe(col("new_folds")) & col(
        "avg_mape"
    ).eqNullSafe(col("new_mape"))
    outdated = run_log.join(targets, "run_id", "left").filter(~is_current)
    return outdated.withColumns(
        {"n_folds": col("new_folds"), "avg_mape": col("new_mape")}
    )


def build_leaderboard(runs: DataFrame) -> DataFrame:
    """Compute each model type's median error and win rate over the folds it ran on, per experiment."""
    group_keys = ["experiment", "model_type"]
    runs = runs.dropna(subset=OBSERVED_FOLD_KEYS)
    fold_stats = runs.groupBy(*OBSERVED_FOLD_KEYS, "model_type").agg(
        count("*").alias("n_runs"),
        count_if(isnull(finite_or_null("mape"))).alias("n_no_metric"),
        F.min(_run_sort_key()).alias("best"),
    )
    is_winner = col("best") == F.min("best").over(
        Window.partitionBy(OBSERVED_FOLD_KEYS)
    )
    model_stats = (
        fold_stats.withColumn("won", is_winner)
        .dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(
            F.sum("n_runs").alias("n_runs"),
            count("*").alias("n_folds"),
            count_if("won").alias("n_wins"),
            (count_if("won") / count("*")).alias("win_rate"),
            F.sum("n_no_metric").alias("n_no_metric"),
        )
    )
    scored_runs = runs.filter(isnotnull("model_type") & is_finite("mape")).select(
        *group_keys, "mape", "run_id"
    )
    return model_stats.join(
        _compute_median_errors(scored_runs, group_keys), group_keys, "left"
    )


def _compute_median_errors(scored_runs: DataFrame, keys: list[str]) -> DataFrame:
    """Compute exact medians by rank. Spark's ``median`` would hold an entire group in one task's memory."""
    groups = LargeGroups(keys)
    ranked = groups.sized(
        groups.numbered(scored_runs, ["mape", "run_id"], "rank", ties=False), "n"
    )
    middle_rows = ranked.filter((2 * col("rank") - col("n")).between(0, 2))
    return middle_rows.groupBy(keys).agg(avg("mape").alias("median_mape"))


def compute_error_trend(challenger_runs: DataFrame) -> DataFrame:
    """Compare each series' ``avg_mape`` with that of its previous experiment, ordered by experiment name."""
    window = Window.partitionBy(SERIES_KEYS).orderBy("experiment")
    lagged = challenger_runs.select(
        "experiment",
        *SERIES_KEYS,
        "avg_mape",
        lag("experiment").over(window).alias("previous_experiment"),
        lag("avg_mape").over(window).alias("previous_avg_mape"),
    )
    return lagged.withColumn(
        "mape_change", finite_or_null("avg_mape") - finite_or_null("previous_avg_mape")
    )


def build_dataset_lineage(
    runs: DataFrame, registry: DataFrame, dataset_versions: DataFrame
) -> DataFrame:
    """Count total and registered runs per experiment and dataset, and add each dataset's first commit."""
    registered_runs = registry.select(
        "run_id", lit(True).alias("is_registered")
    ).distinct()
    usage = (
        runs.filter(isnotnull("dataset_md5"))
        .join(registered_runs, "run_id", "left")
        .groupBy("experiment", "dataset_md5")
        .agg(count("*").alias("n_runs"), count("is_registered").alias("n_registered"))
    )
    first_commit = F.min(struct("committed_at", "commit_id", "size_bytes")).alias(
        "first"
    )
    return usage.join(
        dataset_versions.groupBy("dataset_md5").agg(first_commit), "dataset_md5", "left"
    ).select(
        *usage.columns,
        content_path("dataset_md5").alias("content_path"),
        "first.commit_id",
        "first.committed_at",
        "first.size_bytes",
    )
