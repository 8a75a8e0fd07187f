"""Queries that build, save, version and split the training panel."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from shelfcast.columns import (
    DATE,
    FEATURE_COLS,
    FOLD_KEYS,
    LABEL,
    PANEL_COLS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.jobs import prepare
from shelfcast.operators import splits
from shelfcast.operators.fingerprint import fingerprint
from shelfcast.operators.joins import left_join_series
from shelfcast.operators.panel import with_prices
from shelfcast.operators.series import SeriesFrame
from shelfcast.plans import inputs
from shelfcast.plans.inputs import CUTOFF
from shelfcast.session import run_concurrently, materialize
from shelfcast.sources.snapshots import PanelArchive
from shelfcast.sources.warehouse import Warehouse

ARCHIVED_CUTOFFS = (datetime.date(2024, 12, 1), datetime.date(2025, 1, 1))


def _prepare(
    spark: SparkSession, data_dir: str, fill_strategy: prepare.FillStrategy
) -> DataFrame:
    source = Warehouse.tuned(spark, data_dir)
    output = Warehouse.scratch(spark, "panel")
    return prepare.prepare_panel(
        source, source.read("experiment_plan"), CUTOFF, output, fill_strategy
    ).rows


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and save the training panel, filling gaps within each series."""
    return _prepare(spark, data_dir, "series")


def prepare_features_table_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and save the training panel, filling gaps across the whole table in date order."""
    return _prepare(spark, data_dir, "table")


def prepare_features_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily prices and discounts to the training panel."""
    source = Warehouse.tuned(spark, data_dir)
    prices = source.read("daily_prices").filter(col(DATE) < CUTOFF)
    return with_prices(inputs.load_filled_panel(source), prices)


def panel_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel as CSV, overwrite the export to simulate a rerun, and read it back."""
    panel = materialize(inputs.load_filled_panel(Warehouse.tuned(spark, data_dir)).rows)
    csv_table = Warehouse.scratch(spark, "export").table("panel_csv")
    csv_table.replace(panel)
    csv_table.replace(panel)
    return csv_table.read()


def read_panel_snapshot(
    spark: SparkSession,
    data_dir: str,
    archived_cutoffs: Sequence[datetime.date] = ARCHIVED_CUTOFFS,
) -> DataFrame:
    """Snapshot panels at earlier cutoffs and summarize the training input with and without the working copy."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "panel-versions")
    plan = source.read("experiment_plan")
    archive = PanelArchive(workspace)
    snapshot_targets = [
        (cutoff, Warehouse.scratch(spark, "earlier-panel"))
        for cutoff in archived_cutoffs
    ]
    run_concurrently(
        spark,
        *(
            partial(prepare.save_panel, source, plan, *target)
            for target in [*snapshot_targets, (CUTOFF, workspace)]
        )
    )
    for _, warehouse in snapshot_targets:
        archive.commit(warehouse.table("panel"))

    def summarize_panel(scenario: str, warehouse: Warehouse) -> DataFrame:
        origin, panel = archive.working_or_latest(warehouse.table("panel"))
        return (
            panel.read()
            .groupBy(
                lit(scenario).alias("scenario"),
                *SERIES_KEYS,
                lit(origin).alias("source")
            )
            .agg(
                count("*").alias("n_rows"),
                F.max(DATE).alias("last_dt"),
                F.sum(LABEL).alias("total_sellout_raw"),
            )
        )

    return summarize_panel("present", workspace).union(
        summarize_panel("missing", Warehouse.scratch(spark, "no-panel"))
    )


def series_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content hash of each series' training rows to detect changed or duplicate histories."""
    panel = inputs.load_filled_panel(Warehouse.tuned(spark, data_dir)).rows.select(
        PANEL_COLS
    )
    return fingerprint(panel, by=SERIES_KEYS).drop("content_path")


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the panel, apply sales corrections, and return each row with its day's mean label before the refresh."""
    source = Warehouse.tuned(spark, data_dir)
    workspace = Warehouse.scratch(spark, "panel")
    plan = source.read("experiment_plan")
    old_panel = prepare.save_panel(source, plan, CUTOFF, workspace)
    refreshed_keys = prepare.refresh_panel(
        source, plan, inputs.load_accepted_corrections(source), workspace
    )

    old_frame = SeriesFrame.measure(old_panel)
    refresh_flags = refreshed_keys.withColumn("refreshed", lit(True))
    old_label_agg = avg(LABEL).alias("old_sellout_raw")
    old_labels = old_frame.partitioned().map(
        lambda df: df.groupBy(SERIES_DAY_KEYS).agg(old_label_agg)
    )
    flagged_panel = left_join_series(
        old_frame.alike(workspace.read("panel")),
        old_frame.alike(refresh_flags),
        SERIES_KEYS,
    )
    comparison = left_join_series(
        flagged_panel, old_labels, SERIES_DAY_KEYS
    ).rows.fillna(False, ["refreshed"])
    return comparison.select(*old_panel.columns, "old_sellout_raw", "refreshed")


def fold_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation rows for every planned series and validation window."""
    source = Warehouse.tuned(spark, data_dir)
    folds = inputs.load_planned_folds(source)
    fold_rows = splits.assign_folds(
        splits.select_complete_rows(inputs.load_filled_panel(source, only=folds)).rows,
        folds,
    )
    return fold_rows.select(*FOLD_KEYS, "row_no", DATE, "split", *FEATURE_COLS, "y")


def fold_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed training and validation date ranges and row counts for every planned fold."""
    source = Warehouse.tuned(spark, data_dir)
    folds = inputs.load_planned_folds(source)
    return splits.compute_fold_bounds(
        inputs.load_filled_panel(source, only=folds).rows, folds
    )


def fill_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fold's training labels imputed from future values and its imputed validation labels."""
    source = Warehouse.tuned(spark, data_dir)
    folds = inputs.load_planned_folds(source)
    return splits.audit_fill_leakage(
        inputs.load_observed_panel(source, only=folds), folds
    )


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Return a reproducible random split of each series into 80% training and 20% validation rows."""
    panel = inputs.load_filled_panel(Warehouse.tuned(spark, data_dir))
    return splits.random_split(
        panel.map(lambda df: df.select(*SERIES_KEYS, "row_no", DATE, LABEL)), seed
    )


def last_rows_holdout(spark: SparkSession, data_dir: str, n_test: int = 5) -> DataFrame:
    """Return each series' dates and labels, holding out the last ``n_test`` rows for testing."""
    return splits.hold_out_last(
        inputs.load_filled_panel(Warehouse.tuned(spark, data_dir)).map(
            splits.univariate
        ),
        n_test,
    )
