"""Schemas, keys and storage settings for every table that the jobs read or write."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

from shelfcast.columns import (
    CALENDAR_COLS,
    OBSERVED_DATE_COLS,
    PRICE_COLS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TEST_PERIOD_COLS,
    VALIDATION_WINDOW_COLS,
)
from shelfcast.sources.formats import (
    CSV,
    JSON_LINES,
    MODEL_PARQUET,
    PARQUET,
    FileFormat,
)


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage settings of a table.

    Attributes:
        columns: Required columns, as a DDL string.
        optional: Optional columns, filled with nulls if missing from the source.
        key: Merge key columns, used to match rows in an upsert.
        lookup_by: Columns to shard and sort by, so that point lookups avoid a full scan.
        n_shards: Number of partition directories that the ``lookup_by`` values are hashed into.
        rows_per_shard: If set, each write derives its shard count from its row count, rounded up to a power of two.
        is_export: Whether the table is stored as a plain directory of files for external tools.
    """

    columns: str
    optional: str = ""
    key: Sequence[str] = ()
    lookup_by: Sequence[str] = ()
    n_shards: int = 16
    rows_per_shard: int | None = None
    file_format: FileFormat = PARQUET
    is_export: bool = False

    @cached_property
    def required(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.columns}, {self.optional}" if self.optional else self.columns
        )


def _build_columns_ddl(names: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_SERIES = _build_columns_ddl(SERIES_KEYS, "string")
_SERIES_DAY = f"{_SERIES}, forecast_dt date"
_PROMOTION = "promotion_target_day int, promotion_day_type int, discount_rate double"
_MEASURES = "sellout double, sellout_raw double"
_PANEL = f"{_SERIES_DAY}, {_PROMOTION}, {_MEASURES}, {_build_columns_ddl(CALENDAR_COLS, 'int')}"
_DELIVERY = "extract_id bigint, received_at timestamp_ntz"
_EXTRACT = (
    f"{_DELIVERY}, {_SERIES}, forecast_dt string, sellout string, sellout_raw string"
)
_CONFIG = f"{_SERIES}, model_type array<string>, dat_preprocessing string"
_VERSION = f"{_SERIES}, model_version int, run_id string"
_DATASET_VERSION = "commit_id string, committed_at timestamp_ntz, dataset_md5 string, size_bytes bigint"

RUN_STRING_COLUMNS = [*SERIES_KEYS, "model_type", "dataset_md5"]
RUN_DATE_COLUMNS = [*VALIDATION_WINDOW_COLS, *OBSERVED_DATE_COLS]

MODEL_PARAMETERS = """
    intercept double,
    coefficients array<double>,
    hinges array<struct<start_dt date, slope double>>,
    waves array<struct<period_days double, sin_coef double, cos_coef double>>"""
TREES = "array<array<struct<feature int, threshold double, left_node int, right_node int, leaf_value double>>>"
_MODEL = (
    f"model_type string, feature_cols array<string>, {MODEL_PARAMETERS}, trees {TREES}"
)
# `payload` stores models that have no dedicated columns: a serialized forest or a pickled custom model.
_MODEL_EXTRAS = "payload binary, preparation map<string, string>"
# The large shard count effectively gives each experiment its own partition directory.
_BY_EXPERIMENT = {"lookup_by": ["experiment"], "n_shards": 1 << 30}

TABLES = {
    # Source tables. The jobs also update the run log, registry, model store and sales.
    "order_items": TableSpec(
        """order_id bigint, line_no int, customer_id string, store_id string, created_at_ym string,
        order_created_at string, item struct<sku string, quantity int>"""
    ),
    "promo_calendar": TableSpec(f"{_SERIES_DAY}, {_PROMOTION}"),
    "daily_sales": TableSpec(
        f"{_SERIES_DAY}, {_MEASURES}",
        optional=f"{_DELIVERY}, change_kind string",
        key=SERIES_DAY_KEYS,
    ),
    "daily_prices": TableSpec(
        f"{_SERIES_DAY}, {_build_columns_ddl(PRICE_COLS, 'double')}"
    ),
    "sales_extract": TableSpec(_EXTRACT),
    "store_items": TableSpec("customer_id string, store_id string, ssku string"),
    "experiment_plan": TableSpec(
        """customer_id string, store_id string, all_skus boolean, sku_list array<string>,
        validation_windows array<struct<val_start date, val_end date>>"""
    ),
    "series_config": TableSpec(_CONFIG, file_format=JSON_LINES, is_export=True),
    "run_log": TableSpec(
        f"""run_id string, experiment string, status string, start_time timestamp_ntz,
        params struct<{_build_columns_ddl(RUN_STRING_COLUMNS + RUN_DATE_COLUMNS, 'string')}>, metrics struct<mape double>, note string""",
        optional="""outcome string, asked_type string, settings string, n_train bigint, n_val bigint, mse double,
        n_folds bigint, avg_mape double""",
        key=["run_id"],
        **_BY_EXPERIMENT,
    ),
    "model_registry": TableSpec(
        f"model_name string, model_version int, run_id string, {_SERIES}, created_at timestamp_ntz"
    ),
    "model_store": TableSpec(
        f"run_id string, {_MODEL}",
        optional=_MODEL_EXTRAS,
        key=["run_id"],
        file_format=MODEL_PARQUET,
    ),
    "dataset_versions": TableSpec(_DATASET_VERSION, optional="version_no bigint"),
    # Data preparation.
    "panel": TableSpec(f"{_PANEL}, row_no bigint", key=SERIES_DAY_KEYS),
    "panel_csv": TableSpec(_PANEL, file_format=CSV, is_export=True),
    "accepted_sales": TableSpec(
        f"{_DELIVERY}, {_SERIES_DAY}, {_MEASURES}", key=["extract_id"]
    ),
    "rejected_sales": TableSpec(
        f"{_EXTRACT}, reject_reason string", key=["extract_id"]
    ),
    "received_sales": TableSpec(f"{_SERIES_DAY}, {_MEASURES}"),
    "new_series_config": TableSpec(
        f"{_CONFIG}, first_order_date date", key=SERIES_KEYS
    ),
    "order_counts": TableSpec(
        "order_date date, sku string, n_lines bigint",
        optional="n_unique_lines bigint",
        key=["order_date", "sku"],
    ),
    # Experiments and model promotion.
    "validation_predictions": TableSpec(
        f"run_id string, {_SERIES}, row_no bigint, forecast_dt date, y double, yhat double",
        key=["run_id"],
    ),
    "forest_settings": TableSpec(
        f"{_SERIES}, n_trees int, max_depth int, min_leaf_rows int, mse double",
        key=SERIES_KEYS,
    ),
    "reproductions": TableSpec(
        f"""run_id string, {_SERIES}, val_start date, val_end date, model_type string,
        logged_mse double, reproduced_mse double, problem string,
        data_changed boolean, latest_n_train bigint, latest_n_val bigint, latest_mse double"""
    ),
    "flat_runs": TableSpec(
        f"""run_id string, experiment string, status string, {_build_columns_ddl(RUN_STRING_COLUMNS, 'string')},
        {_build_columns_ddl(RUN_DATE_COLUMNS, 'date')}, mape double, model_name string, model_uri string""",
        **_BY_EXPERIMENT,
    ),
    "fold_winners": TableSpec(
        f"""experiment string, {_SERIES}, {_build_columns_ddl(TEST_PERIOD_COLS, 'date')},
        run_id string, model_type string, mape double, n_runs bigint""",
        key=["experiment", *SERIES_KEYS, *TEST_PERIOD_COLS],
    ),
    "challengers": TableSpec(
        f"""experiment string, {_SERIES}, n_folds bigint, avg_mape double,
        run_id string, model_type string, test_end_dt date""",
        key=["experiment", *SERIES_KEYS],
    ),
    "comparison_report": TableSpec(
        f"{_SERIES}, new_metric double, old_metric double, is_first_model boolean, status string",
        file_format=CSV,
        is_export=True,
    ),
    # Publishing and scoring.
    "published_models": TableSpec(
        f"{_VERSION}, publish_round int, {_MODEL}",
        optional=_MODEL_EXTRAS,
        key=[*SERIES_KEYS, "model_version"],
        lookup_by=SERIES_KEYS,
        n_shards=1 << 16,
        rows_per_shard=2000,
        file_format=MODEL_PARQUET,
    ),
    "unstored_versions": TableSpec(_VERSION),
    "model_pointers": TableSpec(
        f"{_SERIES}, n_published bigint, model_version int, run_id string, model_type string",
        key=SERIES_KEYS,
    ),
    "predictions": TableSpec(
        f"""{_SERIES}, row_no bigint, forecast_dt date,
        model_version int, run_id string, model_type string, yhat double""",
        optional="problem string, preparation string, inputs map<string, double>",
    ),
    "failed_fits": TableSpec(f"{_SERIES}, model_type string, reason string"),
    "forecasts": TableSpec(
        f"{_SERIES_DAY}, model_type string, n_train bigint, yhat double",
        optional="run_id string, backtest_mse double",
    ),
    "live_predictions": TableSpec(
        f"{_SERIES_DAY}, run_id string, y double, yhat double"
    ),
    "live_error_sums": TableSpec(
        f"""{_SERIES}, run_id string, n_rows bigint, last_dt date,
        squared_error double, n_nonzero bigint, percentage_error double"""
    ),
}
