"""Tests for the backtest, promotion, publishing and scoring jobs: custom models, reruns and interruptions."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql.functions import rand

from shelfcast import cli
from shelfcast.columns import LINEAR
from shelfcast.jobs import cycle, prepare
from shelfcast.models.catalog import ModelCatalog
from shelfcast.operators.fitting import fit_tasks
from shelfcast.operators.splits import select_complete_rows
from shelfcast.plans import inputs
from shelfcast.plans.inputs import CUTOFF, LATEST_RETRAINING
from shelfcast.sources.tables import Table
from shelfcast.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    january,
    create_table_df,
    settings,
    stopped_before_commit,
)

MODEL_LISTS = {
    "tea": ["linear_regression", "random_forest", "seasonal", "c_s_tea"],
    "jam": ["c_s_jam", "boosted"],
    "unsold": ["linear_regression"],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Warehouse:
    """Create a single-store warehouse with tea and jam sales, using the last ten days of January for validation."""
    day_keys = [
        ("c", "s", sku, january(day)) for sku in ("tea", "jam") for day in range(1, 36)
    ]
    tables = {
        "promo_calendar": [(*key, key[3].day % 2, 0, 0.0) for key in day_keys],
        "daily_sales": [
            (*key, float(key[3].day % 5), key[3].day % 5 + key[3].day % 3 + 1.0)
            for key in day_keys
        ],
        "daily_prices": [
            (*key, 9.0, 9.0 - key[3].day % 3, None, None, None, None)
            for key in day_keys
        ],
        "store_items": [("c", "s", sku) for sku in MODEL_LISTS],
        "experiment_plan": [("c", "s", True, None, [(january(22), january(32))])],
        "series_config": [
            ("c", "s", sku, model_types, f"{sku}.py")
            for sku, model_types in MODEL_LISTS.items()
        ],
    }
    folder = tmp_path_factory.mktemp("shop")
    for name, rows in tables.items():
        create_table_df(spark, name, rows).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return Warehouse(spark, str(folder))


@pytest.fixture
def experiment(shop, work):
    """Save the panel and return the backtest arguments."""
    prepare.save_panel(shop, shop.read("experiment_plan"), CUTOFF, work)
    return "trial", shop.read("experiment_plan"), shop.read("series_config"), work


def count_table_rows(work):
    return [
        work.table(name).read().count()
        for name in ("run_log", "model_store", "validation_predictions")
    ]


def test_trains_with_price_feature_and_scores_from_published_model_only(
    shop, work, tmp_path, caplog
):
    config_path = tmp_path / "config.yaml"
    serving = Warehouse(work.spark, str(tmp_path / "served"))
    template = "- {{customer_id: c, store_id: s, sku: {}, model_type: [linear_regression], dat_preprocessing: {}}}\n"
    config_path.write_text(
        template.format("tea", "with_prices.py") + template.format("jam", "lost.py")
    )
    train_command = f"backtest-prepared --source {shop.root} --config {config_path} --work {work.root} --experiment e"
    for command in [
        *[f"{train_command} --cutoff 2025-02-01"] * 2,
        f"promote --work {work.root} --experiment e",
        f"publish --work {work.root} --target {serving.root}",
        f"score --work {serving.root} --published --source {shop.root} --cutoff 2025-02-03",
    ]:
        cli.main(command.split())
    outcomes = work.read("run_log").select("params.sku", "outcome")
    predictions = serving.read("predictions")
    assert_same_rows(outcomes, [("tea", "ok"), ("jam", "unknown_preparation")])
    actuals = shop.read("daily_sales").filter(
        "sku = 'tea' AND forecast_dt < '2025-02-03'"
    )
    assert_same_rows(
        predictions.select("forecast_dt", "yhat"),
        actuals.select("forecast_dt", "sellout_raw"),
    )

    prepare.save_panel(shop, shop.read("experiment_plan"), CUTOFF, work)
    cli.main(["score", "--work", work.root])
    assert "1 models were trained on another preparation" in caplog.text
    assert (
        work.read("predictions").first().problem
        == "the rows lack the features today_price"
    )


def test_fits_are_independent_of_partitioning_and_other_series(shop):
    panel = select_complete_rows(inputs.load_filled_panel(shop))
    tasks = inputs.load_planned_tasks(shop)
    expected = (
        fit_tasks(panel, tasks, ModelCatalog.standard())
        .predictions.filter("sku = 'tea'")
        .collect()
    )
    shuffled = panel.map(lambda df: df.filter("sku = 'tea'").orderBy(rand(1)))
    with settings(shop.spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            fit_tasks(shuffled, tasks, ModelCatalog.standard()).predictions,
            expected,
            tolerance=0,
        )


def test_cycle_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, shop, work, tmp_path
):
    def run(work):
        return cycle.run_cycle(
            shop,
            shop.read("experiment_plan"),
            "january",
            CUTOFF,
            work,
            [LINEAR, "random_forest"],
        )

    baseline = Warehouse(spark, str(tmp_path / "undisturbed"))
    expected = run(baseline).collect()
    assert [(row.model_version, row.n_runs, row.n_scored) for row in expected] == [
        (1, 2, 31)
    ] * 2

    tables = [
        "series_config",
        "panel_csv",
        "run_log",
        "model_registry",
        "published_models",
        "predictions",
    ]
    for table in tables:
        with stopped_before_commit(table):
            run(work)
    assert_same_rows(run(work), expected)
    assert_same_rows(work.read("comparison_report"), baseline.read("comparison_report"))
    for table in [*tables, "panel", "model_store"]:
        assert len(work.table(table).commits()) == len(baseline.table(table).commits())


def test_cli_runs_jobs_end_to_end(spark, shop, work, tmp_path):
    plan_path = tmp_path / "plan.yaml"
    plan_path.write_text(
        "- {customer_id: c, store_id: s, sku_list: [tea], validation_windows: [[2025-01-22, 2025-02-01]]}"
    )
    common_args = f"--source {shop.root} --plan {plan_path} --work {work.root}"
    serving_path = tmp_path / "served"
    for command in [
        f"extract --source {shop.root} --name sales --customers c --stores s t --target {tmp_path}/sales",
        f"configure {common_args} --model-types linear_regression seasonal",
        f"prepare {common_args} --cutoff 2025-02-01 --archive",
        f"backtest {common_args} --experiment january",
        f"promote --work {work.root} --experiment january",
        f"compact --work {work.root} --table run_log",
        f"publish --work {work.root} --target {serving_path}",
        f"score --work {work.root}",
        f"forecast {common_args} --cutoff 2025-02-01",
    ]:
        cli.main(command.split())

    assert spark.read.parquet(f"{tmp_path}/sales").count() == 70
    assert (
        Warehouse(spark, str(serving_path))
        .table("published_models")
        .lookup("c", "s", "tea")
        .count()
        == 1
    )
    assert [
        work.read(name).dropna(subset="yhat").count()
        for name in ("predictions", "forecasts")
    ] == [31, 4]
    assert (
        work.read("run_log").first().params.dataset_md5
        == work.read("dataset_versions").first().dataset_md5
    )
