"""Streaming jobs for daily sales and sales corrections."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import DATE, LABEL, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import calendar_parts
from shelfcast.jobs.prepare import preparation_settings
from shelfcast.operators import accuracy, corrections
from shelfcast.operators.narrowing import KeySet
from shelfcast.operators.panel import (
    build_panel,
    join_calendar_with_sales,
    clean_calendar,
    clean_sales,
)
from shelfcast.operators.scope import Scope
from shelfcast.operators.scoring import score
from shelfcast.session import materialize
from shelfcast.sources.tables import Table
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.batches import for_each_batch

# Days to search before a change for a fully observed day. If there is none, the whole series is recomputed.
LOOK_BACK_DAYS = 14


def merge_corrections(
    extract: DataFrame, work: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's valid rows into ``daily_sales`` and append invalid rows to ``rejected_sales``."""

    def merge_batch(parsed: DataFrame, work: Warehouse) -> None:
        work.table("rejected_sales").append(corrections.rejected_rows(parsed))
        accepted = corrections.accepted_rows(parsed)
        sales = work.writable("daily_sales")
        affected_keys = KeySet.of(accepted.select(SERIES_DAY_KEYS))
        sales.merge(
            corrections.newer_than_held(
                corrections.latest_deliveries(accepted),
                sales.read(affected_keys.around),
            )
        )

    return for_each_batch(
        corrections.parse_extract(extract),
        "sales_corrections",
        work,
        merge_batch,
        interval,
    )


def maintain_panel(
    sales: DataFrame,
    calendar: DataFrame,
    scope: Scope,
    cutoff: datetime.date,
    work: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append incoming sales to ``received_sales`` and incrementally update ``panel`` from them.

    A new day can change imputed values back to the previous observed day, and all later imputed values and row
    numbers. Only those rows of the series are recomputed and rewritten.
    """
    if (
        existing_panel := work.table("panel")
    ).exists() and existing_panel.properties() != preparation_settings(cutoff):
        raise ValueError(
            f"{existing_panel.path} holds no panel that was filled series by series up to {cutoff}"
        )
    sales = clean_sales(sales.filter(col(DATE) < cutoff).dropna(subset=SERIES_KEYS))

    def update_panel(batch: DataFrame, work: Warehouse) -> None:
        received_sales = work.table("received_sales")
        panel = work.table("panel")
        batch = received_sales.read_commit(received_sales.append(scope.apply(batch)))
        if not panel.exists():
            panel.replace(
                build_panel(calendar, received_sales.read(), scope, cutoff).rows,
                preparation_settings(cutoff),
            )
            return
        anchors = materialize(
            _find_last_observed_days(batch, received_sales.read(), panel)
        )
        affected_ranges = KeySet.of(
            anchors.select(*SERIES_KEYS, col("anchor_dt").alias(DATE)), lower_bound=DATE
        )
        recomputed = build_panel(
            affected_ranges.matching(calendar),
            affected_ranges.matching(received_sales.read()),
            scope,
            cutoff,
        ).rows
        after_anchor = recomputed.join(anchors, SERIES_KEYS).filter(
            isnull("anchor_dt") | (col(DATE) > col("anchor_dt"))
        )
        panel.merge(
            after_anchor.withColumn("row_no", col("row_no") + col("rows_before"))
        )

    return for_each_batch(scope.prune(sales), "panel", work, update_panel, interval)


def _find_last_observed_days(
    batch: DataFrame, received_sales: DataFrame, panel: Table
) -> DataFrame:
    """For each series in the batch, return the last earlier panel day with both measures and its row offset."""
    first_changes = batch.groupBy(SERIES_KEYS).agg(F.min(DATE).alias("changed_dt"))
    lookback_keys = KeySet.of(
        first_changes.select(
            *SERIES_KEYS, date_sub("changed_dt", LOOK_BACK_DAYS).alias(DATE)
        ),
        lower_bound=DATE,
    )
    filter_lookback = partial(lookback_keys.matching, n_days=LOOK_BACK_DAYS)
    observed_days = (
        panel.read(filter_lookback)
        .join(filter_lookback(received_sales.dropna()), SERIES_DAY_KEYS, "left_semi")
        .groupBy(SERIES_KEYS)
    )
    last_observed = observed_days.agg(
        F.max(struct(DATE, (1 - col("row_no")).alias("back"))).alias("last")
    )
    return first_changes.join(last_observed, SERIES_KEYS, "left").select(
        *SERIES_KEYS,
        col(f"last.{DATE}").alias("anchor_dt"),
        coalesce(-col("last.back"), lit(0)).alias("rows_before"),
    )


def track_errors(
    sales: DataFrame,
    calendar: DataFrame,
    models: DataFrame,
    cutoff: datetime.date,
    work: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming sales from ``cutoff`` onward, appending to ``live_predictions`` and ``live_error_sums``.

    The calendar and models are filtered to each micro-batch's days and series before any shuffle.
    """
    calendar, sales = (
        df.filter(col(DATE) >= cutoff).dropna(subset=SERIES_KEYS)
        for df in (calendar, sales)
    )
    calendar, models = materialize(clean_calendar(calendar)), materialize(models)
    actuals = clean_sales(sales).withColumnRenamed(LABEL, "y").filter(isnotnull("y"))

    def score_batch(batch: DataFrame, work: Warehouse) -> None:
        joined = join_calendar_with_sales(
            KeySet.of(batch.select(SERIES_DAY_KEYS)).around(calendar), batch
        )
        labelled = joined.map(
            lambda df: df.filter(isnotnull("y")).withColumns(calendar_parts(DATE))
        )
        scored = score(
            labelled,
            KeySet.of(batch.select(SERIES_KEYS)).around(models),
            [DATE, "y", "run_id"],
        )
        predictions = work.table("live_predictions")
        new_predictions = predictions.read_commit(
            predictions.append(accuracy.filter_evaluable_rows(scored))
        )
        work.table("live_error_sums").append(accuracy.error_sums(new_predictions))

    return for_each_batch(actuals, "forecast_errors", work, score_batch, interval)


def compute_running_errors(work: Warehouse) -> DataFrame:
    """Return per-series error metrics over all rows scored by ``track_errors``."""
    return accuracy.errors_from_sums(work.table("live_error_sums").read())
