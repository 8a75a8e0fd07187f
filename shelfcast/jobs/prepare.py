"""Build, save and incrementally refresh the training panel."""

import datetime
import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit

from shelfcast.columns import (
    DATE,
    DEFAULT_PREPARATION,
    MEASURE_COLS,
    PANEL_COLS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.functions.numbers import finite_columns
from shelfcast.operators import panel as panels
from shelfcast.operators.corrections import apply_corrections
from shelfcast.operators.scope import Scope
from shelfcast.operators.series import SeriesFrame
from shelfcast.operators.table_fill import fill_along_table
from shelfcast.session import materialize
from shelfcast.sources.conform import conform_to_schema
from shelfcast.sources.formats import CSV
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

FillStrategy = Literal["series", "table"]


@dataclass(frozen=True)
class PreparedPanel:
    """The saved panel, with the shape and location of its CSV export."""

    rows: DataFrame
    n_rows: int
    columns: list[str]
    csv_folder: str


def preparation_settings(
    cutoff: datetime.date, fill: FillStrategy = "series"
) -> dict[str, str]:
    """Return the preparation metadata stored with the panel and with every model trained on it."""
    return {"name": DEFAULT_PREPARATION, "cutoff": cutoff.isoformat(), "fill": fill}


def validate_fill_strategy(fill: str) -> None:
    """Raise ``ValueError`` if ``fill`` is not a supported gap-filling strategy."""
    if fill not in ("series", "table"):
        raise ValueError(f"fill must be 'series' or 'table', not {fill!r}")


def build_filled_panel(
    source: Source, scope: Scope, cutoff: datetime.date, fill: FillStrategy
) -> SeriesFrame:
    """Build the panel for dates before ``cutoff``, filling gaps within each series or across the whole table."""
    validate_fill_strategy(fill)
    calendar_df = source.read("promo_calendar")
    observed_panel = panels.build_observed_panel(
        calendar_df, source.read("daily_sales"), scope, cutoff
    )
    if fill == "series":
        return panels.fill_within_series(observed_panel)
    return observed_panel.alike(
        fill_along_table(observed_panel, scope.prune(calendar_df))
    )


def save_panel(
    source: Source,
    plan: DataFrame,
    cutoff: datetime.date,
    output: Warehouse,
    fill: FillStrategy = "series",
) -> DataFrame:
    """Overwrite ``panel`` with the planned stores' data before ``cutoff``, and return the saved rows."""
    filled_df = build_filled_panel(source, Scope.of_plan(plan), cutoff, fill).rows
    output.table("panel").replace(filled_df, preparation_settings(cutoff, fill))
    return output.read("panel")


def export_panel(panel_df: DataFrame, output: Warehouse) -> str:
    """Overwrite ``panel_csv`` and return its directory. Reading the files in name order gives rows in date order."""
    csv_table = output.table("panel_csv")
    return csv_table.folder(csv_table.replace(panels.sort_by_date(panel_df)))


def import_panel(location: str, output: Warehouse) -> DataFrame:
    """Overwrite ``panel`` with an externally prepared panel from a CSV file or directory.

    Columns are matched by header and gaps are not filled. Raises ``ValueError`` on a null series key or date.
    """
    panel_df = conform_to_schema(
        CSV.load(output.spark, location), TABLES["panel_csv"], location
    )
    panel_df = materialize(
        panel_df.withColumns(finite_columns(["discount_rate", *MEASURE_COLS]))
    )
    if null_key_row := panel_df.filter(greatest(*map(isnull, SERIES_DAY_KEYS))).first():
        raise ValueError(
            f"{location} has a row without a series or a date: {null_key_row.asDict()}"
        )
    numbered_df = panels.add_row_numbers(SeriesFrame.measure(panel_df)).rows
    output.table("panel").replace(
        numbered_df, {"name": "imported", "location": location}
    )
    return output.read("panel")


def prepare_panel(
    source: Source,
    plan: DataFrame,
    cutoff: datetime.date,
    output: Warehouse,
    fill: FillStrategy = "series",
) -> PreparedPanel:
    """Save the panel as Parquet for downstream jobs and as CSV for external tools, and report its shape."""
    panel_df = save_panel(source, plan, cutoff, output, fill)
    prepared = PreparedPanel(
        panel_df, panel_df.count(), PANEL_COLS, export_panel(panel_df, output)
    )
    log.info(
        "Saved %d rows with the columns %s to %s",
        prepared.n_rows,
        prepared.columns,
        prepared.csv_folder,
    )
    return prepared


def rebuild_panel_series(
    series_df: DataFrame,
    calendar_df: DataFrame,
    sales_df: DataFrame,
    scope: Scope,
    warehouse: Warehouse,
) -> None:
    """Rebuild the given series in the saved panel, without recomputing or rewriting other series."""
    panel_table = warehouse.table("panel")
    settings = panel_table.properties()
    if settings.get("fill") != "series":
        raise ValueError(
            f"{panel_table.path} holds no panel that was filled series by series"
        )
    cutoff = datetime.date.fromisoformat(settings["cutoff"])
    panel_table.merge(
        panels.build_panel(
            calendar_df, sales_df, scope.narrowed_to(series_df), cutoff
        ).rows
    )


def refresh_panel(
    source: Source, plan: DataFrame, corrections_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply accepted sales corrections to the saved panel, and return the affected series.

    ``corrections_df`` must include every correction not yet applied to ``daily_sales`` in ``source``. The calendar
    must still cover the dates it covered when the panel was prepared.
    """
    cutoff = warehouse.table("panel").properties().get("cutoff")
    corrections_df = materialize(
        corrections_df.filter(col(DATE) < lit(cutoff).cast("date"))
    )
    affected_series_df = corrections_df.select(SERIES_KEYS).distinct()
    sales_df = apply_corrections(source.read("daily_sales"), corrections_df)
    rebuild_panel_series(
        affected_series_df,
        source.read("promo_calendar"),
        sales_df,
        Scope.of_plan(plan),
        warehouse,
    )
    return affected_series_df
