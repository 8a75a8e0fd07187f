"""Tests for preparing, saving, versioning, correcting and splitting the panel."""

import csv
import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, lit

from shelfcast.columns import (
    CALENDAR_COLS,
    MEASURE_COLS,
    PANEL_COLS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfcast.jobs import ingest, prepare
from shelfcast.operators import panel as panels
from shelfcast.operators.ordering import LargeGroups, SmallGroups
from shelfcast.operators.scope import Scope
from shelfcast.operators.splits import random_split
from shelfcast.plans import ingestion_sql, inputs, preparation, preparation_sql
from shelfcast.plans.inputs import CUTOFF
from shelfcast.session import MAX_GROUP_ROWS
from tests.helpers import (
    assert_same_rows,
    january,
    create_table_df,
    settings,
    stopped_before_commit,
)


@pytest.fixture
def observed(spark):
    def build(labels_by_sku: dict[str, dict[int, float | None]]):
        days = [
            (sku, january(day), y)
            for sku, labels_by_day in labels_by_sku.items()
            for day, y in labels_by_day.items()
        ]
        calendar = create_table_df(
            spark,
            "promo_calendar",
            [("c", "s", sku, date, 0, 0, 0.0) for sku, date, _ in days],
        )
        sales = create_table_df(
            spark,
            "daily_sales",
            [("c", "s", sku, date, y, y) for sku, date, y in days if y is not None],
        )
        return panels.build_observed_panel(calendar, sales, Scope("c", "s"), CUTOFF)

    return build


def labels(panel):
    return [row.sellout_raw for row in panel.orderBy("sku", "row_no").collect()]


def test_interpolates_gaps_by_position_without_leakage_past_cutoff(observed):
    series = {
        "a: all kinds of gap": {1: None, 2: 10.0, 3: None, 4: None, 5: 40.0, 6: None},
        "b: uneven dates": {1: 0.0, 2: None, 11: 10.0},
        "c: never sold": {1: None, 2: None},
        "d: ends on the cutoff": {30: 10.0, 31: None, 32: 30.0},
    }
    filled = panels.fill_within_series(observed(series)).rows
    assert labels(filled) == [None, 10, 20, 30, 40, 40] + [0, 5, 10] + [None, None] + [
        10,
        10,
    ]


def test_calendar_features_use_iso_week_and_calendar_year(observed):
    df = observed({"a": {-1: 1.0, -1458: 1.0}}).rows.select(
        col("forecast_dt").cast("string"), *CALENDAR_COLS
    )
    assert_same_rows(
        df, [("2024-12-30", 2024, 12, 1, 30, 0), ("2021-01-03", 2021, 1, 53, 3, 6)]
    )


@pytest.mark.parametrize(
    "groups", [SmallGroups(["sku"]), LargeGroups(["sku"])], ids=["whole", "split"]
)
def test_interpolation_matches_pandas_across_blocks_and_spans(spark, groups):
    rng = random.Random(5)
    rows = [
        (
            str(density),
            row_no,
            *(
                rng.uniform(-5, 50) if rng.random() < density else None
                for _ in MEASURE_COLS
            ),
        )
        for density in (0, 0.01, 0.05, 0.5, 1)
        for row_no in range(1, 301)
    ]
    expected = pd.DataFrame(rows, columns=["sku", "row_no", *MEASURE_COLS])
    expected[MEASURE_COLS] = expected.groupby("sku")[MEASURE_COLS].transform(
        lambda values: values.interpolate()
    )
    df = spark.createDataFrame(
        rows, "sku string, row_no long, sellout double, sellout_raw double"
    )
    with settings(spark, {MAX_GROUP_ROWS: "4"}):
        assert_same_rows(
            panels.interpolate(df, groups, "row_no").toPandas().values, expected.values
        )


def test_price_join_keeps_panel_column_on_name_collision(spark, observed):
    prices = create_table_df(
        spark,
        "daily_prices",
        [("c", "s", "a", january(1), 9.0, 8.0, None, None, None, None)],
    )
    joined = panels.with_prices(
        observed({"a": {1: 3.0}}), prices.withColumn("sellout", lit(-1.0))
    )
    assert_same_rows(joined.select("sellout", "today_price"), [(3.0, 8.0)])
    assert len(joined.columns) == 21


def test_rerun_overwrites_csv_sorted_by_date(awkward, work):
    plan = awkward.source.read("experiment_plan")
    prepare.prepare_panel(awkward.source, plan, CUTOFF, work)
    with settings(
        awkward.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        prepared = prepare.prepare_panel(
            awkward.source, plan, datetime.date(2024, 12, 1), work
        )

    dates = []
    paths = sorted(Path(prepared.csv_folder).glob("*.csv"))
    for path in paths:
        with path.open(encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == prepared.columns == PANEL_COLS
            dates += [record["forecast_dt"] for record in reader]
    assert len(paths) > 1 and dates == sorted(dates) and dates[-1] == "2024-11-30"
    assert len(dates) == prepared.n_rows == work.read("panel_csv").count()


def test_csv_round_trip_preserves_panel_content_and_order(awkward, work, tmp_path):
    prepared = prepare.prepare_panel(
        awkward.source, awkward.source.read("experiment_plan"), CUTOFF, work
    )
    imported = prepare.import_panel(prepared.csv_folder, work)
    assert_same_rows(
        imported.select(PANEL_COLS), prepared.rows.select(PANEL_COLS), tolerance=0
    )
    assert_same_rows(
        imported.select(*SERIES_DAY_KEYS, "row_no"),
        prepared.rows.select(*SERIES_DAY_KEYS, "row_no"),
    )

    (tmp_path / "undated.csv").write_text(
        ",".join(PANEL_COLS) + "\nc,s,007,,0,0,0.0,1,1,2025,1,1,1,2\n"
    )
    with pytest.raises(ValueError, match="without a series or a date"):
        prepare.import_panel(str(tmp_path / "undated.csv"), work)


def test_refresh_rewrites_only_corrected_series_and_recovers_from_interruption(
    awkward, work
):
    source = awkward.source
    plan = awkward.source.read("experiment_plan")
    prepare.save_panel(source, plan, CUTOFF, work)
    with stopped_before_commit("panel"):
        prepare.refresh_panel(
            source, plan, inputs.load_accepted_corrections(source), work
        )
    for _ in range(2):
        prepare.refresh_panel(
            source, plan, inputs.load_accepted_corrections(source), work
        )

    panel = work.table("panel")
    expected_sql = f"SELECT * EXCLUDE (old_sellout_raw, refreshed) FROM ({preparation_sql.REFRESH_FEATURES})"
    awkward.assert_matches(panel.read(), expected_sql)
    awkward.assert_matches(
        panel.read_commit(panel.commits()[-1]), f"{expected_sql} WHERE refreshed"
    )


def test_upsert_is_idempotent_and_recovers_from_interruption(awkward, work):
    work.copy_from(awkward.source, "daily_sales")
    accepted = inputs.load_accepted_corrections(awkward.source)
    sales = work.table("daily_sales")
    with stopped_before_commit("daily_sales"):
        ingest.upsert_sales(accepted, work)
    for _ in range(2):
        merged = ingest.upsert_sales(accepted, work).select(
            *SERIES_DAY_KEYS, *MEASURE_COLS, "extract_id"
        )
        awkward.assert_matches(
            merged,
            f"SELECT * EXCLUDE (change_kind) FROM ({ingestion_sql.UPSERT_DAILY_SALES})",
        )
    assert sales.read_commit(sales.commits()[-1]).isEmpty()


def test_rejected_rows_keep_raw_values_and_strict_mode_raises(awkward, work):
    extract = awkward.source.read("sales_extract")
    with pytest.raises(ingest.MalformedExtractError):
        ingest.validate_extract(extract, work, strict=True)
    assert not work.table("accepted_sales").exists()

    for _ in range(2):
        ingest.validate_extract(extract, work)
    accepted = work.read("accepted_sales")
    rejected = work.read("rejected_sales")
    awkward.assert_matches(
        accepted,
        f"SELECT * EXCLUDE (reject_reason) FROM ({ingestion_sql.ACCEPTED_CORRECTIONS})",
    )
    assert_same_rows(
        rejected.drop("reject_reason"),
        extract.join(accepted, "extract_id", "left_anti"),
    )
    ingest.validate_extract(
        extract.join(accepted, "extract_id", "left_semi"), work, strict=True
    )


def test_series_fingerprints_match_iff_histories_are_equal(awkward, work):
    for name in ("promo_calendar", "daily_sales"):
        df = awkward.source.read(name)
        work.table(name).replace(
            df.union(df.withColumn("sku", concat("sku", lit(" again"))))
        )
    work.copy_from(awkward.source, "experiment_plan")
    histories = defaultdict(Counter)
    for row in inputs.load_filled_panel(work).rows.select(PANEL_COLS).collect():
        histories[row[:3]][row[3:]] += 1

    fingerprints = {
        row[:3]: row
        for row in preparation.series_fingerprints(work.spark, work.root).collect()
    }
    assert {key: row.n_rows for key, row in fingerprints.items()} == {
        key: counts.total() for key, counts in histories.items()
    }
    for left, right in combinations(fingerprints, 2):
        assert (fingerprints[left].fingerprint == fingerprints[right].fingerprint) == (
            histories[left] == histories[right]
        )


def test_random_split_depends_only_on_seed(observed):
    labels_by_day = dict.fromkeys(range(-70, 31), 1.0)

    def get_validation_keys(skus, seed):
        split_df = random_split(observed(dict.fromkeys(skus, labels_by_day)), seed)
        return set(
            split_df.where("sku = 'a' AND split = 'val'")
            .select(*SERIES_KEYS, "row_no")
            .collect()
        )

    baseline = get_validation_keys("a", 42)
    assert len(baseline) == 21 and get_validation_keys(
        "cba", 42
    ) == baseline != get_validation_keys("a", 43)
