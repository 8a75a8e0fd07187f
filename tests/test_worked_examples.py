"""Tests against hand-calculated expected results on small synthetic datasets."""

import datetime
import math

import pytest
from pyspark.sql.functions import col

from shelfcast.columns import BUILT_IN_TYPES, FOREST, LINEAR, SEASONAL
from shelfcast.jobs.rollback import roll_back
from shelfcast.operators import runs
from shelfcast.plans import training
from tests.helpers import (
    assert_same_rows,
    january,
    create_table_df,
    stopped_before_commit,
)

NOON = datetime.datetime(2025, 1, 1, 12)


def fill(warehouse, **tables):
    for name, rows in tables.items():
        warehouse.table(name).replace(
            create_table_df(warehouse.spark, name, rows).coalesce(1)
        )


def run(run_id, sku, mape, start_day=1, end_day=9, experiment="new"):
    params = (
        "c",
        "s",
        sku,
        LINEAR,
        *[None] * 5,
        str(january(start_day)),
        str(january(end_day)),
    )
    return run_id, experiment, "FINISHED", NOON, params, (mape,), None


def version(sku, model_version, run_id):
    return f"c_s_{sku}", model_version, run_id, "c", "s", sku, NOON


def line(run_id, intercept, **coefficients):
    return (
        run_id,
        LINEAR,
        list(coefficients),
        intercept,
        list(coefficients.values()),
        None,
        None,
        None,
    )


def test_challenger_selection_breaks_ties_between_runs_and_folds(spark):
    run_log = [run("b", "tied", 2.0), run("a", "tied", 2.0), run("0", "tied", None)]
    run_log += [run("d", "unscored", None), run("c", "unscored", math.nan)]
    run_log += [run("f", "infinite", math.inf), run("e", "infinite", math.nan)]
    run_log += [
        run("g", "folds", 1.0, 5, 9),
        run("h", "folds", 2.0, 3, 9),
        run("i", "folds", 6.0, 1, 8),
    ]
    challengers_df = runs.challengers(
        runs.fold_winners(runs.flatten_runs(create_table_df(spark, "run_log", run_log)))
    )
    expected = [
        ("tied", "a", 2.0),
        ("unscored", "c", None),
        ("infinite", "f", math.inf),
        ("folds", "h", 3.0),
    ]
    assert_same_rows(challengers_df.select("sku", "run_id", "avg_mape"), expected)


def test_rollback_restores_best_version_and_is_idempotent(work):
    models = {
        "worse": [line("w1", 0.0, sellout=1.0), line("w2", 2.0, sellout=1.0)],
        "tied": [line("t1", 1.0, sellout=1.0), line("t2", -1.0000001, sellout=1.0)],
        "broken": [line("b1", 3.0, sellout=1.0), line("b2", None)],
        "priced": [line("p1", 10.0), line("p2", 0.0, today_price=4.0)],
        "unusable": [line("u1", None)],
        "unsold": [line("n1", 1.0)],
    }
    daily_keys = [
        ("c", "s", sku, january(day))
        for sku in models
        if sku != "unsold"
        for day in (31, 32, 33)
    ]
    fill(
        work,
        promo_calendar=[(*key, 0, 0, 0.0) for key in daily_keys],
        daily_sales=[
            (*key, 10.0 * key[3].day, 10.0 * key[3].day) for key in daily_keys
        ],
        daily_prices=[
            ("c", "s", "priced", january(32), None, price, *[None] * 4)
            for price in (3.0, 2.0, math.nan)
        ],
        model_store=[model for rows in models.values() for model in rows],
        model_registry=[
            version(sku, n, model[0])
            for sku, rows in models.items()
            for n, model in enumerate(rows, 1)
        ],
    )

    def run_rollback():
        return roll_back(work, work.read("model_store"), january(32), work).drop(
            "customer_id", "store_id", "run_id"
        )

    with stopped_before_commit("model_registry"):
        run_rollback()
    expected = [
        ("worse", 2, 2, 2, 1, 4.0, 0.0, "rolled_back"),
        ("tied", 2, 2, 2, 2, 1.0000002, 1.0000002, "kept"),
        ("broken", 2, 1, 2, 1, None, 9.0, "rolled_back"),
        ("priced", 2, 2, 1, 1, 4.0, 0.0, "rolled_back"),
        ("unusable", 1, 0, 0, None, None, None, "not_compared"),
        ("unsold", 1, 0, 0, None, None, None, "not_compared"),
    ]
    assert_same_rows(run_rollback(), expected)
    assert run_rollback().filter("status = 'rolled_back'").isEmpty()
    restored_df = (
        work.read("model_registry")
        .filter("model_version > 2")
        .select("model_name", "model_version", "run_id")
    )
    assert_same_rows(
        restored_df,
        [("c_s_worse", 3, "w1"), ("c_s_broken", 3, "b1"), ("c_s_priced", 3, "p1")],
    )


def test_selects_matching_model_type_per_series_and_detects_known_changepoint(work):
    changepoint = datetime.date(2024, 7, 15)
    generators = {
        FOREST: lambda date: 50.0 * (10 <= date.day < 20),
        LINEAR: lambda date: 5.0 + date.day + 2 * date.month,
        SEASONAL: lambda date: 20.0 + 0.5 * max((date - changepoint).days, 0),
    }
    daily_keys = [
        ("c", "s", sku, january(day)) for sku in generators for day in range(-365, 36)
    ]
    fill(
        work,
        promo_calendar=[(*key, 0, 0, 0.0) for key in daily_keys],
        daily_sales=[(*key, 0.0, generators[key[2]](key[3])) for key in daily_keys],
        experiment_plan=[("c", "s", True, None, [(january(-40), january(0))])],
        series_config=[
            ("c", "s", sku, list(BUILT_IN_TYPES), None) for sku in generators
        ],
    )
    best_models_df = (
        training.forecast_with_best_model(work.spark, work.root)
        .select("sku", "model_type")
        .distinct()
    )
    assert_same_rows(best_models_df, [(sku, sku) for sku in generators])

    detected = (
        training.trend_changepoints(work.spark, work.root)
        .filter(col("sku") == SEASONAL)
        .collect()
    )
    assert detected and all(
        abs((row.changepoint_dt - changepoint).days) < 40 for row in detected
    )
    assert sum(row.slope_change for row in detected) == pytest.approx(0.5, abs=0.02)
