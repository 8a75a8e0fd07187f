"""Ingest late-arriving and corrected sales."""

from pyspark.sql import DataFrame

from shelfcast.operators import corrections
from shelfcast.session import run_concurrently, materialize
from shelfcast.sources.warehouse import Warehouse


class MalformedExtractError(ValueError):
    """Raised when a date or number in the extract cannot be parsed."""


def validate_extract(
    extract_df: DataFrame, output: Warehouse, strict: bool = False
) -> DataFrame:
    """Append typed valid rows to ``accepted_sales``, and raw invalid rows with a reason to ``rejected_sales``.

    Returns all parsed rows. With ``strict``, malformed input fails the job before either table is written.
    """
    parsed_df = materialize(corrections.parse_extract(extract_df))
    if strict and (bad_row := parsed_df.filter("is_malformed").first()):
        raise MalformedExtractError(
            f"Extract row {bad_row.extract_id} is malformed: {bad_row.text.asDict()}"
        )
    run_concurrently(
        output.spark,
        lambda: output.table("accepted_sales").append_missing(
            corrections.accepted_rows(parsed_df)
        ),
        lambda: output.table("rejected_sales").append_missing(
            corrections.rejected_rows(parsed_df)
        ),
    )
    return parsed_df


def upsert_sales(accepted_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert accepted rows into ``daily_sales``, keeping the latest record per series and day, and return the table."""
    sales_table = warehouse.writable("daily_sales")
    existing_df = sales_table.read()
    changes_df = corrections.newer_than_held(
        corrections.latest_deliveries(accepted_df), existing_df
    )
    sales_table.merge(corrections.with_change_kind(changes_df, existing_df))
    return sales_table.read()
