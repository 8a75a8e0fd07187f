"""Tests that every query expressible in SQL matches its reference SQL result."""

import bisect
import importlib

import pytest
from shelfcast.operators.orders import estimate_cardinalities
from shelfcast.plans import (
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    tracking,
)
from tests.helpers import assert_same_rows

PLAN_MODULES = [
    "configuration",
    "ingestion",
    "preparation",
    "exploration",
    "tracking",
    "serving",
    "replays",
]


def discover_sql_queries():
    for module_name in PLAN_MODULES:
        statements = vars(importlib.import_module(f"shelfcast.plans.{module_name}_sql"))
        module = importlib.import_module(f"shelfcast.plans.{module_name}")
        for name, query in vars(module).items():
            if (
                getattr(query, "__module__", None) == module.__name__
                and name.upper() in statements
            ):
                yield pytest.param(query, statements[name.upper()], id=name)


def test_cardinality_estimates_are_within_five_percent(data):
    exact = {
        row[:2]: row[2:]
        for row in data.duck.sql(ingestion_sql.EXACT_ORDER_CARDINALITIES).fetchall()
    }
    estimates = data.run(ingestion.approx_order_cardinalities).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        n_lines, n_orders, n_series = exact[row.customer_id, row.created_at_ym]
        dimensions = ["customer"] * (row.customer_id is not None) + ["month"] * (
            row.created_at_ym is not None
        )
        assert (row.grain, row.n_lines) == ("_".join(dimensions), n_lines)
        assert row.approx_orders == pytest.approx(n_orders, rel=0.05)
        assert row.approx_series == pytest.approx(n_series, rel=0.05)


def test_cardinality_estimates_are_independent_of_duplicates_and_partitioning(spark):
    lines = spark.range(30_000, numPartitions=1).selectExpr(
        "id AS order_id",
        "'c' AS customer_id",
        "'s' AS store_id",
        "'202501' AS created_at_ym",
        "'0' AS order_created_at",
        "named_struct('sku', string(id % 9000), 'quantity', 1) AS item",
    )
    duplicated = lines.union(lines).repartition(5)
    assert_same_rows(
        estimate_cardinalities(duplicated).drop("n_lines"),
        estimate_cardinalities(lines).drop("n_lines"),
    )


def test_quantile_estimates_are_observed_values_within_rank_tolerance(data):
    exact = {
        row[:2]: row[2]
        for row in data.duck.sql(exploration_sql.SORTED_STORE_SALES).fetchall()
    }
    estimates = data.run(exploration.approx_sales_quantiles).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        values = exact[row.customer_id, row.store_id]
        assert (row.n_rows, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_dataset_profile_logs_panel_schema(awkward, caplog):
    with caplog.at_level("INFO", "shelfcast"):
        awkward.run(exploration.dataset_profile)
    assert "sku string, forecast_dt date, promotion_target_day int" in caplog.text
    assert (
        "sellout double, sellout_raw double, year int, month int, week int, day int, weekday int"
        in caplog.text
    )
