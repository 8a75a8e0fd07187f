"""Tests that task size stays bounded as the series count grows, regardless of the session's partition count."""

import csv
import datetime
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from shelfcast.columns import DATE, LINEAR, MEASURE_COLS, PRICE_PREPARATION, SERIES_KEYS
from shelfcast.jobs import prepare
from shelfcast.operators import global_forest
from shelfcast.operators.scope import MAX_LISTED_IDS
from shelfcast.plans import (
    exploration,
    inputs,
    preparation,
    preparation_sql,
    replays,
    training,
)
from shelfcast.session import MAX_BROADCAST_BYTES, ROWS_PER_TASK, materialize
from shelfcast.sources.warehouse import Warehouse
from tests.helpers import january, make_max_task_row_counter, create_table_df, settings

SHOP_SERIES = [("acme", "web", f"sku-{number}") for number in range(160)]
DAYS = [january(day) for day in range(-118, 32)]
N_ROWS = len(SHOP_SERIES) * len(DAYS)
TASK_ROWS = N_ROWS // 6
SMALL_TASK_CONF = {
    ROWS_PER_TASK: str(TASK_ROWS),
    MAX_BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Create a synthetic warehouse with one store and many equal-length series."""
    daily_keys = [(*series, day) for series in SHOP_SERIES for day in DAYS]
    sent_at = datetime.datetime(2025, 2, 3)
    tables = {
        "promo_calendar": [(*key, 0, 0, 0.0) for key in daily_keys],
        "daily_sales": [
            (*key, i / 7, float(i % 13)) for i, key in enumerate(daily_keys) if i % 11
        ],
        "daily_prices": [(*key, 9.0, 8.0, 1.0, 0.1, 1.0, None) for key in daily_keys],
        "experiment_plan": [("acme", "web", True, [], [(january(28), january(32))])],
        "series_config": [(*series, [LINEAR], None) for series in SHOP_SERIES],
        "store_items": SHOP_SERIES,
        "sales_extract": [
            (i, sent_at, *series, "2025-01-30", "4", "4")
            for i, series in enumerate(SHOP_SERIES[:40])
        ],
        "run_log": [],
    }
    root = tmp_path_factory.mktemp("shop")
    for name, rows in tables.items():
        create_table_df(spark, name, rows).coalesce(1).write.parquet(
            str(root / f"{name}.parquet")
        )
    return Warehouse(spark, str(root))


def assert_small_tasks(spark, build_df):
    with settings(spark, SMALL_TASK_CONF):
        get_max_task_rows = make_max_task_row_counter(spark)
        build_df().write.format("noop").mode("overwrite").save()
    assert 0 < get_max_task_rows() <= N_ROWS * 0.6


def test_missing_values_are_counted_in_small_tasks(spark, shop):
    assert_small_tasks(
        spark, lambda: exploration.missing_value_counts(spark, shop.root)
    )


def test_series_filter_join_runs_in_small_tasks(spark, shop):
    assert_small_tasks(
        spark,
        lambda: inputs.load_filled_panel(shop, only=shop.read("series_config")).rows,
    )


def test_small_tasks_do_not_change_panel_rows(awkward, short_series_limit):
    with settings(awkward.spark, SMALL_TASK_CONF | {ROWS_PER_TASK: "300"}):
        awkward.assert_matches(
            inputs.load_filled_panel(awkward.source).rows,
            preparation_sql.PREPARE_FEATURES,
        )


def test_panel_stream_runs_in_small_tasks(spark, shop):
    assert_small_tasks(spark, lambda: replays.stream_prepare_features(spark, shop.root))


def test_merge_matches_null_keys_with_small_tasks(spark, work):
    sales = work.table("daily_sales")
    sales.replace(
        create_table_df(
            spark,
            "daily_sales",
            [("acme", None, "tea", january(day), 1.0, 1.0) for day in (1, 1, 2)],
        )
    )
    sales.merge(
        create_table_df(
            spark, "daily_sales", [("acme", None, "tea", january(1), 5.0, 5.0)]
        )
    )
    with settings(spark, SMALL_TASK_CONF | {ROWS_PER_TASK: "2"}):
        assert sorted(
            (row.forecast_dt.day, row.sellout) for row in sales.read().collect()
        ) == [(1, 5.0), (2, 1.0)]


def test_rolling_origin_backtest_runs_in_small_tasks(spark, shop):
    assert_small_tasks(
        spark, lambda: training.rolling_origin_backtest(spark, shop.root)
    )


def test_saved_panel_backtest_runs_in_small_tasks(spark, shop):
    assert_small_tasks(spark, lambda: training.backtest_experiment(spark, shop.root))


def test_export_is_sorted_by_date_in_small_tasks(spark, shop, work):
    plan_df = shop.read("experiment_plan")
    assert_small_tasks(
        spark, lambda: prepare.prepare_panel(shop, plan_df, inputs.CUTOFF, work).rows
    )
    part_files = sorted(Path(work.table("panel_csv").path).glob("part-*.csv"))
    dates = [
        row["forecast_dt"]
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert dates == [day.isoformat() for day in DAYS for _ in SHOP_SERIES]


def test_forecast_cycle_runs_in_small_tasks(spark, shop):
    assert_small_tasks(spark, lambda: training.forecast_cycle(spark, shop.root))


def test_feature_refresh_runs_in_small_tasks(spark, shop):
    assert_small_tasks(spark, lambda: preparation.refresh_features(spark, shop.root))


def test_runs_are_reproduced_in_small_tasks(spark, shop):
    assert_small_tasks(spark, lambda: training.reproduce_runs(spark, shop.root))


def test_prices_are_added_in_small_tasks(spark, shop):
    panels = inputs.get_planned_panels(shop)
    series_df = shop.read("series_config")
    price_preparation = inputs.SITE_PREPARATIONS[PRICE_PREPARATION]
    assert_small_tasks(
        spark,
        lambda: panels.prepare(series_df, price_preparation, inputs.CUTOFF).panel.rows,
    )


def test_table_wide_gap_fill_runs_in_small_tasks(spark, shop):
    scope = inputs.get_planned_scope(shop)
    assert_small_tasks(
        spark,
        lambda: prepare.build_filled_panel(shop, scope, inputs.CUTOFF, "table").rows,
    )


def test_random_split_runs_in_small_tasks(spark, shop):
    assert_small_tasks(spark, lambda: preparation.random_split(spark, shop.root))


def test_csv_round_trip_runs_in_small_tasks(spark, shop):
    assert_small_tasks(
        spark, lambda: preparation.panel_csv_round_trip(spark, shop.root)
    )


def test_panel_snapshots_are_built_in_small_tasks(spark, shop):
    assert_small_tasks(spark, lambda: preparation.read_panel_snapshot(spark, shop.root))


def test_backtest_resumes_in_small_tasks(spark, shop):
    assert_small_tasks(spark, lambda: training.resume_backtest(spark, shop.root))


def test_rows_with_missing_values_are_found_in_small_tasks(spark, shop):
    assert_small_tasks(
        spark, lambda: exploration.rows_with_missing_values(spark, shop.root)
    )


def test_series_are_fingerprinted_in_small_tasks(spark, shop):
    assert_small_tasks(spark, lambda: preparation.series_fingerprints(spark, shop.root))


def test_global_forest_runs_in_small_tasks(spark, shop, monkeypatch):
    monkeypatch.setattr(global_forest, "ROWS_PER_PARTITION", TASK_ROWS)
    assert_small_tasks(
        spark,
        lambda: training.forecast_global_forest(
            spark, shop.root, january(1), january(32)
        ),
    )


@pytest.fixture
def long_plan(spark, shop, tmp_path):
    """Copy `shop` with more planned customers than an IN filter can list, and enable AQE broadcast joins."""
    root = shutil.copytree(
        shop.root,
        tmp_path / "shop",
        ignore=shutil.ignore_patterns("experiment_plan.parquet"),
    )
    customer_ids = lit(
        ["acme", *(f"brand-{number}" for number in range(MAX_LISTED_IDS))]
    )
    plan_df = shop.read("experiment_plan").withColumn(
        "customer_id", explode(customer_ids)
    )
    plan_df.write.parquet(f"{root}/experiment_plan.parquet")
    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}):
        yield str(root)


def test_random_split_runs_in_small_tasks_with_many_customers(spark, long_plan):
    assert_small_tasks(spark, lambda: preparation.random_split(spark, long_plan))


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_duplicate_and_null_keys_in_series_filter_add_no_rows(
    spark, shop, broadcast_bytes
):
    filter_rows = [
        (*series, [LINEAR], None)
        for series in (*SHOP_SERIES[:2], SHOP_SERIES[0], ("acme", "web", None))
    ]
    with settings(spark, SMALL_TASK_CONF | {MAX_BROADCAST_BYTES: broadcast_bytes}):
        panel_df = inputs.load_filled_panel(
            shop, only=create_table_df(spark, "series_config", filter_rows)
        ).rows
        assert dict(panel_df.groupBy("sku").count().collect()) == {
            "sku-0": len(DAYS),
            "sku-1": len(DAYS),
        }


@pytest.mark.parametrize("kept_as", ["delivery", "table", "stage"])
def test_daily_rows_are_scanned_in_small_tasks(spark, work, kept_as):
    n_files = 6 * spark.sparkContext.defaultParallelism
    col_exprs = {DATE: lit(january(1))}
    col_exprs |= dict.fromkeys(SERIES_KEYS, col("id").cast("string")) | dict.fromkeys(
        MEASURE_COLS, lit(1.0)
    )
    sales_df = spark.range(500 * n_files, numPartitions=n_files).withColumns(col_exprs)
    if kept_as == "delivery":
        sales_df.write.parquet(f"{work.root}/daily_sales.parquet")
    elif kept_as == "table":
        work.table("daily_sales").replace(sales_df)
    with settings(spark, {ROWS_PER_TASK: "500"}):
        conf_before = spark.conf.getAll
        scanned_df = (
            materialize(sales_df) if kept_as == "stage" else work.read("daily_sales")
        )
        partition_sizes = dict(
            scanned_df.groupBy(spark_partition_id()).count().collect()
        ).values()
        assert spark.conf.getAll == conf_before
    assert scanned_df.sparkSession is spark
    assert sum(partition_sizes) == 500 * n_files
    assert max(partition_sizes) <= 1000


def test_csv_round_trip_runs_in_small_tasks_with_many_customers(spark, long_plan):
    assert_small_tasks(
        spark, lambda: preparation.panel_csv_round_trip(spark, long_plan)
    )


def test_panel_snapshots_are_built_in_small_tasks_with_many_customers(spark, long_plan):
    assert_small_tasks(spark, lambda: preparation.read_panel_snapshot(spark, long_plan))


def test_backtest_resumes_in_small_tasks_with_many_customers(spark, long_plan):
    assert_small_tasks(spark, lambda: training.resume_backtest(spark, long_plan))


def test_rows_with_missing_values_are_found_in_small_tasks_with_many_customers(
    spark, long_plan
):
    assert_small_tasks(
        spark, lambda: exploration.rows_with_missing_values(spark, long_plan)
    )


def test_series_are_fingerprinted_in_small_tasks_with_many_customers(spark, long_plan):
    assert_small_tasks(spark, lambda: preparation.series_fingerprints(spark, long_plan))


def test_global_forest_runs_in_small_tasks_with_many_customers(
    spark, long_plan, monkeypatch
):
    monkeypatch.setattr(global_forest, "ROWS_PER_PARTITION", TASK_ROWS)
    assert_small_tasks(
        spark,
        lambda: training.forecast_global_forest(
            spark, long_plan, january(1), january(32)
        ),
    )
