"""Tests that streaming jobs interrupted in their second micro-batch restart without data loss or duplicates."""

import datetime
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from shelfcast.columns import MEASURE_COLS, PROMOTION_COLS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.jobs.extract import ORDERS_SINCE
from shelfcast.operators.scope import Scope
from shelfcast.plans import ingestion_sql, replays_sql
from shelfcast.plans.inputs import CUTOFF, get_planned_scope
from shelfcast.session import MAX_BROADCAST_BYTES, materialize
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import orders, sales, tracking
from shelfcast.streaming.batches import for_each_batch, replay_table, watch_folder
from tests.helpers import (
    assert_same_rows,
    january,
    create_table_df,
    settings,
    make_shuffle_row_counter,
    stopped_before_commit,
)


@pytest.fixture
def arriving(awkward, tmp_path):
    """Return a factory that streams a table as three files. `awkward` rows are unordered, so every batch has late data."""

    def make_stream(table_name):
        arrow_table = pq.read_table(f"{awkward.folder}/{table_name}.parquet")
        (tmp_path / "landing").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table.take(list(range(part, arrow_table.num_rows, 3))),
                tmp_path / "landing" / f"{part}.parquet",
            )
        return watch_folder(
            awkward.spark, str(tmp_path / "landing"), table_name, files_per_batch=1
        )

    return make_stream


def interrupt_second_batch(start_query, last_table):
    with stopped_before_commit(last_table, nth=2):
        start_query().awaitTermination()


def interrupt_and_restart(start_query, last_table):
    interrupt_second_batch(start_query, last_table)
    start_query().awaitTermination()


def test_replay_delivers_all_rows_in_multiple_batches(awkward, work):
    batch_sizes = []
    stream = replay_table(awkward.source, "sales_extract", n_batches=4)
    for_each_batch(
        stream, "count", work, lambda batch, _: batch_sizes.append(batch.count())
    ).awaitTermination()
    assert batch_sizes == [100] * 4


def test_multi_file_table_is_replayed_in_place(awkward, work):
    lines = awkward.source.read("order_items").filter(
        "created_at_ym IN ('202503', '202504')"
    )
    received = []
    lines.repartition(3).write.partitionBy("created_at_ym").parquet(
        f"{work.root}/order_items.parquet"
    )
    query = for_each_batch(
        replay_table(work, "order_items"),
        "keep",
        work,
        lambda batch, _: received.extend(batch.collect()),
    )
    query.awaitTermination()
    assert_same_rows(received, lines)
    assert (
        len(query.recentProgress) == 3
        and work.root in query.lastProgress.sources[0].description
    )


def test_late_file_with_old_modification_time_is_not_skipped(
    spark, arriving, work, tmp_path
):
    stream = arriving("sales_extract")
    batch_sizes = []
    query = for_each_batch(
        stream,
        "count",
        work,
        lambda batch, _: batch_sizes.append(batch.count()),
        "100 milliseconds",
    )
    query.processAllAvailable()
    late_file = shutil.copy(
        tmp_path / "landing" / "0.parquet", tmp_path / "late.parquet"
    )
    os.utime(late_file, (0, time.time() - 45 * 86_400))
    late_file.rename(tmp_path / "landing" / late_file.name)
    query.processAllAvailable()
    query.stop()
    assert sum(batch_sizes) == 400 + 134


def test_count_order_lines_recovers_after_restart(awkward, arriving, work):
    lines = arriving("order_items")
    scope = get_planned_scope(awkward.source)
    interrupt_and_restart(
        lambda: orders.count_order_lines(lines, scope, ORDERS_SINCE, work),
        "order_counts",
    )
    awkward.assert_matches(
        work.read("order_counts"), replays_sql.STREAM_DAILY_ORDER_COUNTS
    )


def test_configure_new_series_recovers_after_restart(awkward, arriving, work):
    lines = arriving("order_items")
    config = awkward.source.read("series_config")
    scope = get_planned_scope(awkward.source)
    interrupt_and_restart(
        lambda: orders.configure_new_series(lines, config, scope, work),
        "new_series_config",
    )
    awkward.assert_matches(
        work.read("new_series_config"), replays_sql.STREAM_NEW_SERIES_CONFIG
    )


def test_merge_corrections_recovers_after_restart(awkward, arriving, work):
    extract = arriving("sales_extract")
    work.copy_from(awkward.source, "daily_sales")
    interrupt_and_restart(lambda: sales.merge_corrections(extract, work), "daily_sales")
    merged = work.read("daily_sales").select(
        *SERIES_DAY_KEYS, *MEASURE_COLS, "extract_id"
    )
    awkward.assert_matches(merged, replays_sql.STREAM_SALES_UPSERT)
    awkward.assert_matches(
        work.read("rejected_sales").select("extract_id", "reject_reason"),
        f"SELECT extract_id, reject_reason FROM ({ingestion_sql.PARSE_SALES_EXTRACT}) WHERE reject_reason IS NOT NULL",
    )


def test_panel_is_correct_before_and_after_restart(awkward, arriving, work):
    stream = arriving("daily_sales")
    calendar = awkward.source.read("promo_calendar")

    def start_query():
        return sales.maintain_panel(
            stream, calendar, get_planned_scope(awkward.source), CUTOFF, work
        )

    interrupt_second_batch(start_query, "panel")
    first_batch_cte = (
        f"WITH daily_sales AS (FROM '{work.root}/received_sales/commit=1/*.parquet')"
    )
    awkward.assert_matches(
        work.read("panel"), f"{first_batch_cte} {replays_sql.STREAM_PREPARE_FEATURES}"
    )
    start_query().awaitTermination()
    awkward.assert_matches(work.read("panel"), replays_sql.STREAM_PREPARE_FEATURES)


def test_single_sku_batch_rewrites_only_affected_series(awkward, work, tmp_path):
    sales_df = awkward.source.read("daily_sales")
    calendar = awkward.source.read("promo_calendar")
    is_late = sales_df.sku.eqNullSafe("00123")
    landing_dir = str(tmp_path / "landing")
    for batch in (sales_df.filter(~is_late), sales_df.filter(is_late)):
        batch.write.parquet(landing_dir, mode="append")
        stream = watch_folder(awkward.spark, landing_dir, "daily_sales")
        sales.maintain_panel(
            stream, calendar, get_planned_scope(awkward.source), CUTOFF, work
        ).awaitTermination()

    panel = work.table("panel")
    assert_same_rows(
        panel.read_commit(panel.commits()[-1]).select("sku").distinct(), [("00123",)]
    )
    awkward.assert_matches(panel.read(), replays_sql.STREAM_PREPARE_FEATURES)


def test_in_order_sales_update_panel_incrementally_from_last_observed_dates(
    awkward, work, tmp_path
):
    sales_df = awkward.source.read("daily_sales")
    calendar = awkward.source.read("promo_calendar")
    period = expr("int(forecast_dt >= '2024-12-20') + int(forecast_dt >= '2025-01-15')")
    landing_dir = str(tmp_path / "landing")
    for period_index in range(3):
        sales_df.filter(period == period_index).write.parquet(
            landing_dir, mode="append"
        )
        stream = watch_folder(awkward.spark, landing_dir, "daily_sales")
        sales.maintain_panel(
            stream, calendar, get_planned_scope(awkward.source), CUTOFF, work
        ).awaitTermination()

    panel = work.table("panel")
    awkward.assert_matches(panel.read(), replays_sql.STREAM_PREPARE_FEATURES)
    assert 0 < panel.read_commit(panel.commits()[-1]).count() < panel.read().count() / 2
    with pytest.raises(ValueError, match="holds no panel"):
        sales.maintain_panel(
            stream, calendar, get_planned_scope(awkward.source), january(1), work
        )


def test_new_day_does_not_rewrite_or_shuffle_historical_rows(spark, work, tmp_path):
    day_keys = spark.range(400 * 30).selectExpr(
        "'c' AS customer_id",
        "'s' AS store_id",
        "string(id % 30) AS sku",
        "date_sub(DATE '2025-01-31', int(id / 30)) AS forecast_dt",
    )
    work.table("promo_calendar").replace(
        day_keys.withColumns(dict.fromkeys(PROMOTION_COLS, lit(0)))
    )
    sales_df = day_keys.withColumns(dict.fromkeys(MEASURE_COLS, lit(1.0)))
    landing_dir = str(tmp_path / "landing")
    for batch in (
        sales_df.filter("forecast_dt < '2025-01-29'"),
        sales_df.filter("forecast_dt = '2025-01-30'"),
    ):
        batch.write.parquet(landing_dir, mode="append")
        stream = watch_folder(spark, landing_dir, "daily_sales")
        count_shuffled_rows = make_shuffle_row_counter(spark)
        sales.maintain_panel(
            stream, work.read("promo_calendar"), Scope("c", "s"), CUTOFF, work
        ).awaitTermination()

    assert count_shuffled_rows() < 400 * 30 / 3
    panel = work.table("panel")
    rewritten = (
        panel.read_commit(panel.commits()[-1]).groupBy("forecast_dt", "row_no").count()
    )
    assert_same_rows(rewritten, [(january(day), 369 + day, 30) for day in (29, 30, 31)])


def test_small_batch_does_not_shuffle_calendar_sales_or_models(spark, work, tmp_path):
    key_exprs = [
        "'c' AS customer_id",
        "'s' AS store_id",
        "string(id) AS sku",
        "DATE '2025-02-03' AS forecast_dt",
    ]
    model_exprs = [
        "'linear_regression' AS model_type",
        "array('sellout') AS feature_cols",
        "array(2D) AS coefficients",
    ]
    zero_exprs = [
        f"0 AS {name}" for name in (*PROMOTION_COLS, *MEASURE_COLS, "intercept")
    ]
    null_exprs = [f"NULL AS {name}" for name in ("hinges", "waves", "trees")]
    df = spark.range(5000).selectExpr(
        *key_exprs, *model_exprs, *zero_exprs, *null_exprs, "string(id) AS run_id"
    )
    for name in ("promo_calendar", "daily_sales", "model_store"):
        work.table(name).replace(df)
    models = materialize(
        df.select(*SERIES_KEYS, "run_id").join(work.read("model_store"), "run_id")
    )

    def make_single_row_stream(table_name, *row):
        create_table_df(spark, table_name, [row]).write.parquet(
            str(tmp_path / table_name)
        )
        return watch_folder(spark, str(tmp_path / table_name), table_name)

    noon = datetime.datetime(2025, 2, 4, 12)
    calendar = work.read("promo_calendar")
    count_shuffled_rows = make_shuffle_row_counter(spark)
    sales_stream = make_single_row_stream(
        "daily_sales", "c", "s", "7", january(34), 3.0, 4.0
    )
    sales.track_errors(sales_stream, calendar, models, CUTOFF, work).awaitTermination()
    corrections_stream = make_single_row_stream(
        "sales_extract", 1, noon, "c", "s", "7", "2025-02-03", "1", "2"
    )
    sales.merge_corrections(corrections_stream, work).awaitTermination()
    registry_stream = make_single_row_stream(
        "model_registry", "c_s_7", 1, "7", "c", "s", "7", noon
    )
    tracking.publish_versions(registry_stream, work, work).awaitTermination()
    assert 0 < count_shuffled_rows() < 200
    assert (
        sales.compute_running_errors(work).first().mse == 4
        and work.read("model_pointers").first().run_id == "7"
    )


def test_stream_with_missing_checkpoint_fails_to_start(arriving, work, tmp_path):
    stream = arriving("sales_extract")
    for_each_batch(stream, "count", work, lambda batch, _: None).awaitTermination()
    root_without_checkpoint = shutil.copytree(
        work.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_progress")
    )
    with pytest.raises(FileNotFoundError, match="_progress/count is gone"):
        for_each_batch(
            stream,
            "count",
            Warehouse(work.spark, str(root_without_checkpoint)),
            lambda batch, _: None,
        )


def test_count_order_lines_with_non_broadcast_scope_reads_each_line_once(
    awkward, arriving, work
):
    with settings(
        awkward.spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_BROADCAST_BYTES: "0"},
    ):
        scope = Scope.of_plan(awkward.source.read("experiment_plan"), max_listed=1)
        query = orders.count_order_lines(
            arriving("order_items"), scope, ORDERS_SINCE, work
        )
        query.awaitTermination()
    awkward.assert_matches(
        work.read("order_counts"), replays_sql.STREAM_DAILY_ORDER_COUNTS
    )
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == awkward.source.read("order_items").count()
    )


def test_track_challengers_recovers_after_restart(awkward, arriving, work):
    runs = arriving("run_log")
    interrupt_and_restart(lambda: tracking.track_challengers(runs, work), "challengers")
    awkward.assert_matches(work.read("challengers"), replays_sql.STREAM_CHALLENGERS)


def test_publish_versions_recovers_after_restart(awkward, arriving, work):
    versions = arriving("model_registry")
    interrupt_and_restart(
        lambda: tracking.publish_versions(versions, awkward.source, work),
        "model_pointers",
    )
    awkward.assert_matches(
        work.read("model_pointers"), replays_sql.STREAM_PUBLISH_MODELS
    )
    assert (
        work.read("published_models").count()
        == awkward.frame(replays_sql.STREAM_PUBLISH_MODELS).n_published.sum()
    )
