"""Tests that physical plans scale to large data and that splitting skewed series does not change results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, least, lit, spark_partition_id

from shelfcast.columns import BUILT_IN_TYPES, DATE, SERIES_KEYS, VALIDATION_WINDOW_COLS
from shelfcast.jobs.extract import run_extract
from shelfcast.models.catalog import ModelCatalog
from shelfcast.models.custom import UserModel
from shelfcast.models.forest import RandomForest
from shelfcast.models.trees import LEAF, Trees
from shelfcast.operators import global_forest
from shelfcast.operators.dispatch import with_estimator
from shelfcast.operators.fitting import fit_tasks
from shelfcast.operators.joins import salted_left_join
from shelfcast.operators.ordering import LargeGroups
from shelfcast.operators.panel import build_panel, build_observed_panel
from shelfcast.operators.scope import Scope
from shelfcast.operators.series import SeriesFrame
from shelfcast.plans import (
    configuration,
    exploration,
    ingestion,
    ingestion_sql,
    inputs,
    preparation,
    preparation_sql,
    tracking,
    training,
)
from shelfcast.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from shelfcast.sources import files
from tests.helpers import (
    assert_same_rows,
    january,
    get_physical_plan,
    create_table_df,
    settings,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_splitting_oversized_series_preserves_backtest_metrics_for_all_model_types(
    awkward,
):
    expected = awkward.run(training.backtest_experiment)
    with settings(awkward.spark, {MAX_GROUP_ROWS: "120"}):
        actual = awkward.run(training.backtest_experiment)
    assert_same_rows(actual, expected, tolerance=1e-7)
    oversized = (
        inputs.load_filled_panel(awkward.source)
        .rows.groupBy(SERIES_KEYS)
        .count()
        .filter("count > 120")
    )
    oversized_fits = actual.filter("status = 'ok' AND mse > 0").join(
        oversized, SERIES_KEYS
    )
    assert {row.model_type for row in oversized_fits.collect()} >= set(BUILT_IN_TYPES)


def make_noisy_series(spark, n_rows, per_day):
    return spark.range(n_rows).select(
        lit("tea").alias("sku"),
        (col("id") + 1).alias("row_no"),
        date_add(
            lit(january(1)), least(floor(col("id") / per_day), lit(140)).cast("int")
        ).alias(DATE),
        (col("id") * 7919 % 50_021).cast("double").alias("sellout"),
        (F.hash("id") / 1e6).alias("y"),
    )


def test_predictions_ignore_rows_after_window_and_custom_models_receive_original_rows(
    spark,
):
    class ChecksumModel:
        def fit(self, x, y):
            self.value = (y * x.sellout).to_numpy() @ range(len(y))

        def predict(self, x):
            return [self.value] * len(x)

    class InfinitePredictionModel(ChecksumModel):
        def predict(self, x):
            return [float("inf")] * len(x)

    catalog = ModelCatalog(ModelCatalog.standard(["sellout"]).named)
    for name, factory in {
        "own": ChecksumModel,
        "infinite": InfinitePredictionModel,
        "raising": object,
    }.items():
        catalog = catalog.with_named(name, UserModel(factory, features=["sellout"]))
    fold = "tea", january(101), january(131)
    tasks = spark.createDataFrame(
        [(*fold, name) for name in catalog.named],
        ["sku", *VALIDATION_WINDOW_COLS, "model_type"],
    )
    short_series, long_series = (
        SeriesFrame.measure(make_noisy_series(spark, n, per_day=3), ["sku"])
        for n in (390, 45_390)
    )
    assert short_series.oversized is None and long_series.oversized is not None

    expected, fits = (
        fit_tasks(series, tasks, catalog) for series in (short_series, long_series)
    )
    assert_same_rows(fits.predictions, expected.predictions)
    assert fits.predictions.count() == 4 * 90
    assert_same_rows(fits.failures.select("model_type"), [("infinite",), ("raising",)])


def test_custom_models_resolve_by_series_key_without_growing_physical_plan(spark):
    custom_models = {
        ("c", "s", f"{i}"): UserModel(object, f"own {i}") for i in range(20_000)
    }
    custom_models["c", "s_x", "y"] = UserModel(object, "namesake", features=[])
    catalog = ModelCatalog(
        ModelCatalog.standard().named, custom_models, UserModel(object, "stand-in")
    )
    expected = [
        ("c", "s", "0", "c_s_0", 4, "own 0"),
        ("c", "s", "19999", "c_s_19999", 20_003, "own 19999"),
        ("c", "s_x", "y", "c_s_x_y", 20_004, "namesake"),
        ("c", "s", "x_y", "c_s_x_y", 20_005, "stand-in"),
        ("c", "s", "7", "seasonal", 3, "seasonal"),
        ("c", "s", "7", "c_s_8", None, "c_s_8"),
        ("c", None, "7", None, None, None),
    ]
    tasks = with_estimator(
        spark.createDataFrame(
            [row[:4] for row in expected], [*SERIES_KEYS, "model_type"]
        ),
        catalog,
    )
    assert_same_rows(
        tasks.select(*SERIES_KEYS, "model_type", "chosen.number", "chosen.logged_type"),
        expected,
    )
    assert len(get_physical_plan(tasks)) < 10_000


def test_global_forest_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(global_forest, "ROWS_PER_PARTITION", 100)
    df = make_noisy_series(spark, 390, per_day=3).withColumns(
        {"customer_id": lit("c"), "store_id": lit("s")}
    )

    def run_backtest(n_partitions):
        config_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.leafNodeDefaultParallelism",
        )
        with settings(spark, dict.fromkeys(config_keys, str(n_partitions))):
            window = january(101), january(131)
            return global_forest.global_forest_backtest(
                df.repartition(n_partitions), *window, ["sellout"]
            ).collect()

    expected = run_backtest(2)
    actual = run_backtest(16)
    assert len({row.yhat for row in expected}) > 10
    assert_same_rows(actual, expected)


def test_forest_on_oversized_fold_keeps_single_row_leaves(spark):
    df = make_noisy_series(spark, 21_500, per_day=500)
    forest = RandomForest(["sellout"], n_trees=6)
    tasks = spark.createDataFrame(
        [("tea", january(43), january(44), "forest")],
        ["sku", *VALIDATION_WINDOW_COLS, "model_type"],
    )
    [model] = fit_tasks(
        SeriesFrame.measure(df, ["sku"]), tasks, ModelCatalog({"forest": forest})
    ).models.collect()
    trees = Trees.from_payload(["sellout"], model.payload)
    leaf_values = trees.value[trees.feature == LEAF]
    assert model.n_train == 21_000 and len(leaf_values) > 6 * 0.62 * 21_000
    assert set(leaf_values) <= {row.y for row in df.filter("row_no <= 21000").collect()}


def test_forest_on_heavily_duplicated_series_fits_every_distinct_row(spark):
    distinct_rows = [
        (january(day), float(units)) for day in (1, 2) for units in range(20)
    ]
    duplicated_rows = [
        row for row in distinct_rows for _ in range(2000 if row[1] == 0 else 30)
    ]
    df = spark.createDataFrame(
        [
            ("tea", row_no, date, units, units**2)
            for row_no, (date, units) in enumerate(duplicated_rows, start=1)
        ],
        "sku string, row_no long, forecast_dt date, sellout double, y double",
    )
    tasks = spark.createDataFrame(
        [("tea", january(2), january(3), "forest")],
        ["sku", *VALIDATION_WINDOW_COLS, "model_type"],
    )
    with settings(spark, {MAX_GROUP_ROWS: "50"}):
        fits = fit_tasks(
            SeriesFrame.measure(df, ["sku"]),
            tasks,
            ModelCatalog({"forest": RandomForest(["sellout"])}),
        )
    validation_df = df.filter(col("forecast_dt") == january(2))
    assert_same_rows(
        fits.predictions.select("row_no", "yhat"), validation_df.select("row_no", "y")
    )


def test_detects_series_oversized_by_join_fan_out(spark):
    day_keys = [("c", "s", "copied", january(1))] * 12 + [
        ("c", "s", "plain", january(day)) for day in range(-60, 30)
    ]
    calendar = create_table_df(
        spark, "promo_calendar", [(*key, 0, 0, 0.0) for key in day_keys]
    )
    sales = create_table_df(
        spark, "daily_sales", [(*key, 1.0, 1.0) for key in day_keys]
    )
    with settings(spark, {MAX_GROUP_ROWS: "100"}):
        panel = build_observed_panel(calendar, sales, Scope("c", "s"), inputs.CUTOFF)
    assert_same_rows(panel.regular.groupBy("sku").count(), [("plain", 90)])
    assert_same_rows(
        panel.oversized.select("sku", "row_no"),
        [("copied", row_no) for row_no in range(1, 145)],
    )


def test_detects_all_oversized_series_when_too_many_to_list(spark):
    df = spark.range(3 * 150 + 2).select(floor(col("id") / 3).alias("sku"))
    with settings(spark, {MAX_GROUP_ROWS: "2"}):
        series = SeriesFrame.measure(df, ["sku"])
    assert (series.oversized.count(), series.regular.count()) == (450, 2)


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    left = spark.createDataFrame(
        [("hot", 1)] * 100 + [("alone", 2), (None, 3)], "key string, a int"
    )
    right = spark.createDataFrame(
        [("hot", n % 3) for n in range(90)] + [("lost", 0), (None, 0)],
        "key string, b int",
    )
    with settings(spark, {MAX_GROUP_ROWS: "200"}):
        joined = salted_left_join(left, right, ["key"])
    assert_same_rows(joined, left.join(right, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        )
        < 9000 / 3
    )


def test_tied_rows_get_consecutive_row_numbers_across_blocks(spark):
    df = spark.createDataFrame(
        [("hot", 1)] * 500 + [("hot", 0), ("cold", 5), ("warm", 5)], "key string, a int"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        numbered = LargeGroups(["key"]).numbered(df, ["a"], "n", ties=True)
    assert_same_rows(
        numbered,
        [
            ("cold", 5, 1),
            ("warm", 5, 1),
            ("hot", 0, 1),
            *(("hot", 1, n) for n in range(2, 502)),
        ],
    )
    assert len(numbered.inputFiles()) > 4


def test_panel_shuffles_each_input_once_and_pushes_down_filters(awkward):
    with settings(awkward.spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        physical_plan = get_physical_plan(
            inputs.load_filled_panel(awkward.source)
            .rows.groupBy(SERIES_KEYS)
            .sum("sellout")
        )
    assert physical_plan.count("Exchange") == 2 and "Python" not in physical_plan
    pushed_filters = re.findall(r"PushedFilters: (.*?), ReadSchema", physical_plan)
    assert len(pushed_filters) == 2
    assert all(
        predicate in filters
        for filters in pushed_filters
        for predicate in ("In(customer_id", "In(store_id", "LessThan(forecast")
    )


def test_non_broadcast_scope_adds_no_shuffle_of_daily_rows(awkward):
    calendar, sales, plan = map(
        awkward.source.read, ("promo_calendar", "daily_sales", "experiment_plan")
    )
    with settings(awkward.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        panel = build_panel(
            calendar, sales, Scope.of_plan(plan, max_listed=1), inputs.CUTOFF
        ).rows
        shuffles = re.findall(
            r"Exchange (\w+)\((\w+)#\d+, (\w+)#\d+, (\w+)#\d+, \d+\)|Exchange",
            get_physical_plan(panel),
        )
        awkward.assert_matches(panel, preparation_sql.PREPARE_FEATURES)
    # Expect one shuffle each for the calendar and sales, plus one of the small series table per input.
    assert shuffles == [("hashpartitioning", *SERIES_KEYS)] * 4


def test_non_broadcast_scope_salts_store_and_customer_join_keys(awkward):
    with settings(
        awkward.spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_BROADCAST_BYTES: "0"},
    ):
        scope = Scope.of_plan(awkward.source.read("experiment_plan"), max_listed=1)
        statements = {
            "sales": ingestion_sql.EXTRACT_DAILY_SALES,
            "orders": ingestion_sql.DAILY_ORDER_COUNTS,
        }
        for name, statement in statements.items():
            df = run_extract(
                awkward.source,
                name,
                {"customers": scope.customers, "stores": scope.stores},
            )
            join_keys = re.findall(r"Join \[(.*?)\], \[wanted", get_physical_plan(df))
            assert len(join_keys) == 2 and all(
                "pmod(xxhash64(" in keys for keys in join_keys
            )
            awkward.assert_matches(df, statement)


def test_large_plan_with_few_distinct_ids_still_prunes_scans(awkward):
    plan = awkward.source.read("experiment_plan")
    assert Scope.of_plan(plan.union(plan), max_listed=plan.count()).is_listed


def test_small_file_with_many_rows_is_not_broadcast(spark, tmp_path):
    spark.range(1_000_000).select((F.hash("id") % 50).alias("units")).write.parquet(
        str(tmp_path / "dense")
    )
    df = spark.read.parquet(str(tmp_path / "dense"))
    assert files.size_bytes(spark, str(tmp_path / "dense")) < 2 << 20
    assert "Broadcast" not in get_physical_plan(df.join(df, "units"))


@pytest.mark.parametrize("query", [training.forecast_linear])
def test_forecast_scans_panel_once(awkward, query):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*sellout_raw",
                get_physical_plan(awkward.run(query)),
            )
        )
        == 1
    )


def test_nested_columns_are_pruned(awkward):
    with settings(awkward.spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "item:struct<sku:string>>" in get_physical_plan(
            awkward.run(ingestion.approx_best_sellers)
        )
        assert "trees" not in get_physical_plan(awkward.run(tracking.registry_audit))


@pytest.mark.parametrize(
    "query",
    [
        configuration.plan_audit,
        preparation.fold_bounds,
        exploration.dataset_profile,
        tracking.model_type_leaderboard,
        tracking.model_staleness,
        training.rolling_origin_backtest,
    ],
)
def test_physical_plan_avoids_unscalable_operators_when_auto_broadcast_is_disabled(
    awkward, query
):
    with settings(awkward.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        physical_plan = get_physical_plan(awkward.run(query))
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|BatchEvalPython", physical_plan
    )
