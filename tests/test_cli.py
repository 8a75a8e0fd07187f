"""CLI tests for the batch and streaming jobs that support the main pipeline."""

import shutil

import pytest

from shelfcast import cli
from shelfcast.columns import MEASURE_COLS, SERIES_DAY_KEYS
from shelfcast.plans import exploration_sql, ingestion_sql, preparation_sql, replays_sql
from shelfcast.streaming.sales import compute_running_errors


@pytest.fixture
def call(awkward, work, tmp_path):
    """Return a function that runs a CLI job with the given arguments and test defaults for its other options."""
    defaults = {
        "source": awkward.folder,
        "data": awkward.folder,
        "work": work.root,
        "target": work.root,
        "landing": tmp_path / "landing",
        "cutoff": "2025-02-01",
        "since": "2025-03-01",
    }

    def run_job(job, *args):
        _, options = cli.JOBS[job]
        cli.main(
            [
                job,
                *(f"--{name}={defaults[name]}" for name in options if name in defaults),
                *args,
            ]
        )

    return run_job


@pytest.fixture
def land(awkward, tmp_path):
    (tmp_path / "landing").mkdir()
    return lambda table: shutil.copy(
        f"{awkward.folder}/{table}.parquet", tmp_path / "landing"
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"shelfcast {job}" in capsys.readouterr().out


def test_refresh_applies_corrections_to_saved_panel(awkward, work, call):
    for job in ("prepare", "correct-sales", "refresh"):
        call(job)
    expected_sql = f"SELECT * EXCLUDE (old_sellout_raw, refreshed) FROM ({preparation_sql.REFRESH_FEATURES})"
    awkward.assert_matches(work.read("panel"), expected_sql)


def test_counts_orders_and_saves_report(awkward, work, call, tmp_path):
    call("count-orders")
    awkward.assert_matches(
        work.read("order_counts").drop("n_unique_lines"),
        ingestion_sql.DAILY_ORDER_COUNTS,
    )
    call(
        "report",
        "--query=exploration.repeated_key_audit",
        f"--save-to={tmp_path}/audit",
    )
    awkward.assert_matches(
        awkward.spark.read.parquet(f"{tmp_path}/audit"),
        exploration_sql.REPEATED_KEY_AUDIT,
    )


@pytest.mark.parametrize(
    ("job", "arriving", "maintained", "statement"),
    [
        (
            "stream-orders",
            "order_items",
            "order_counts",
            replays_sql.STREAM_DAILY_ORDER_COUNTS,
        ),
        (
            "stream-new-series",
            "order_items",
            "new_series_config",
            replays_sql.STREAM_NEW_SERIES_CONFIG,
        ),
        ("stream-panel", "daily_sales", "panel", replays_sql.STREAM_PREPARE_FEATURES),
        (
            "stream-challengers",
            "run_log",
            "challengers",
            replays_sql.STREAM_CHALLENGERS,
        ),
        (
            "stream-publish",
            "model_registry",
            "model_pointers",
            replays_sql.STREAM_PUBLISH_MODELS,
        ),
    ],
    ids=["orders", "new-series", "panel", "challengers", "publish"],
)
def test_streaming_job_processes_landing_directory(
    awkward, work, call, land, job, arriving, maintained, statement
):
    work.copy_from(awkward.source, "model_store")
    land(arriving)
    call(job)
    awkward.assert_matches(work.read(maintained), statement)


def test_stream_corrections_upserts_daily_sales(awkward, work, call, land):
    land("sales_extract")
    call("stream-corrections")
    merged_df = work.read("daily_sales").select(
        *SERIES_DAY_KEYS, *MEASURE_COLS, "extract_id"
    )
    awkward.assert_matches(merged_df, replays_sql.STREAM_SALES_UPSERT)


def test_stream_errors_computes_forecast_errors_for_new_sales(
    awkward, work, call, land
):
    work.copy_from(awkward.source, "model_registry", "model_store")
    land("daily_sales")
    call("stream-errors")
    awkward.assert_matches(
        compute_running_errors(work), replays_sql.STREAM_FORECAST_ERRORS
    )
