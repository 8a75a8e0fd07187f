"""Generate and refresh the series configuration from the item master."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.columns import FOREST
from shelfcast.operators.scope import Scope
from shelfcast.operators.tasks import generate_config, merge_config
from shelfcast.session import materialize
from shelfcast.sources.warehouse import Source, Warehouse


def configure_series(
    source: Source,
    plan: DataFrame,
    output: Warehouse,
    model_types: Sequence[str] = (FOREST,),
) -> DataFrame:
    """Overwrite ``series_config`` with one JSON record per item in the planned stores, and return it."""
    config_table = output.table("series_config")
    config_table.replace(
        generate_config(source.read("store_items"), Scope.of_plan(plan), model_types)
    )
    return config_table.read()


def refresh_config(
    source: Source,
    plan: DataFrame,
    edited_df: DataFrame,
    output: Warehouse,
    model_types: Sequence[str] = (FOREST,),
) -> DataFrame:
    """Merge new items into ``edited_df``, overwrite ``series_config`` and return each series' merge result."""
    generated_df = generate_config(
        source.read("store_items"), Scope.of_plan(plan), model_types
    )
    merged_df = materialize(merge_config(edited_df, generated_df))
    output.table("series_config").replace(merged_df)
    return merged_df
