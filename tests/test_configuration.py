"""Tests for configuration files, the configure job, scopes and named extracts. All names are fictional."""

import datetime
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from shelfcast.jobs import configure, extract
from shelfcast.operators.scope import Scope
from shelfcast.operators.tasks import build_task_grid
from shelfcast.plans.common_sql import IN_PLAN
from shelfcast.plans.ingestion_sql import EXTRACT_DAILY_PRICES, ORDER_LINES
from shelfcast.sources import config_files
from tests.helpers import assert_same_rows

HAND_WRITTEN_PLAN = """[
{"customer_id": "acme", "store_id": "web", "all": False, "owner": {name: someone},
"sku_list": ['A', 00123, NO],  # not yet: B
"validation_windows":[
  ["2024-09-01", 2024-12-01]]},

# {"customer_id": "acme", "store_id": "app", "all": True},
]
"""
HAND_WRITTEN_CONFIG = """
- &usual {customer_id: acme, store_id: web, sku: 00123, model_type: [seasonal], customed: 0}
- {<<: *usual, sku: NO, model_type: [acme_web_NO, ~]}
- {<<: *usual, sku: B}
"""


def test_parses_hand_written_yaml(spark, tmp_path):
    (tmp_path / "plan.yaml").write_text(HAND_WRITTEN_PLAN)
    (tmp_path / "series.yml").write_text(HAND_WRITTEN_CONFIG)
    plan = config_files.read_plan(spark, str(tmp_path / "plan.yaml"))
    config = config_files.read_series_config(spark, str(tmp_path / "series.yml"))
    window = (datetime.date(2024, 9, 1), datetime.date(2024, 12, 1))
    expected_tasks = [
        ("acme", "web", "00123", *window, "seasonal"),
        ("acme", "web", "NO", *window, "acme_web_NO"),
    ]
    assert_same_rows(build_task_grid(plan, config), expected_tasks)


@pytest.mark.parametrize(
    ("name", "text", "complaint"),
    [
        # Each input is intentionally malformed.
        ("plan.json", '[{"customer_id": "a"}, {"customer_id": ', "FAILED_READ_FILE"),
        ("plan.jsonl", '{"customer_id": "a"}\nnot json', "FAILED_READ_FILE"),
        ("plan.yaml", "- {customer_id: [a", "flow sequence"),
        ("plan.yaml", "customer_id: a", "list of records"),
        ("plan.yaml", "- sku_list: A", "MALFORMED_RECORD"),
        ("plan.yaml", "- all: perhaps", "neither true nor false"),
        ("plan.yaml", "- validation_windows: [[2024-02-30, 2024-03-01]]", "not a date"),
    ],
)
def test_malformed_plan_file_raises(spark, tmp_path, name, text, complaint):
    (tmp_path / name).write_text(text)
    with pytest.raises(Exception, match=complaint):
        config_files.read_plan(spark, str(tmp_path / name)).collect()


def test_json_export_is_indented_list_in_config_file_format(awkward, tmp_path):
    config_files.write_plan(
        awkward.source.read("experiment_plan"), str(tmp_path / "plan"), "json"
    )
    [text] = [path.read_text() for path in (tmp_path / "plan").glob("part-*")]
    record = next(
        record for record in json.loads(text) if record["customer_id"] == "#b"
    )
    assert text.startswith("[\n  {")
    assert record["all"] is True and record["validation_windows"][0] == [
        "2024-11-01",
        "2024-12-01",
    ]


def test_configure_rerun_overwrites_json_records(awkward, work):
    plan = awkward.source.read("experiment_plan")
    first = configure.configure_series(awkward.source, plan, work)
    second = configure.configure_series(awkward.source, plan, work, ["seasonal"])
    assert_same_rows(
        second, [(*row[:3], ["seasonal"], row[4]) for row in first.collect()]
    )
    assert "😀" in "".join(
        path.read_text("utf-8") for path in Path(work.root).glob("series_config/*.json")
    )


def test_refresh_config_is_idempotent(awkward, work):
    source = awkward.source
    plan = awkward.source.read("experiment_plan")
    first = configure.refresh_config(source, plan, source.read("series_config"), work)
    second = configure.refresh_config(source, plan, work.read("series_config"), work)
    assert_same_rows(second.drop("change_kind"), first.drop("change_kind"))
    assert (
        first.filter("change_kind = 'added'").count()
        and second.filter("change_kind = 'added'").isEmpty()
    )


def test_large_plan_scope_uses_join_instead_of_in_list(awkward):
    scope = Scope.of_plan(awkward.source.read("experiment_plan"), max_listed=3)
    assert not isinstance(scope.customers, list)
    awkward.assert_matches(
        scope.apply(awkward.source.read("daily_prices")), EXTRACT_DAILY_PRICES
    )


def test_extract_arguments_are_bound_as_literals(awkward):
    custom_extracts = {
        "one_sku": extract.make_sql_extract(
            "store_items", "SELECT DISTINCT ssku FROM {rows} WHERE ssku = :sku"
        )
    }

    def run(**kwargs):
        return extract.run_extract(
            awkward.source,
            "one_sku",
            {"stores": ["web", "WEB"], **kwargs},
            custom_extracts,
        )

    assert_same_rows(run(customers="o'hara", sku='a,"b"\nc'), [('a,"b"\nc',)])
    # The next two calls simulate SQL injection attempts.
    assert run(customers="o'hara", sku="' OR ''='").isEmpty()
    assert run(customers="x') OR ('' = '", sku="NA").isEmpty()
    with pytest.raises(AnalysisException):
        run(customers="o'hara")


def test_invalid_extract_calls_raise(awkward):
    with pytest.raises(ValueError, match="Unknown extract"):
        extract.run_extract(awkward.source, "returns", {"customers": [], "stores": []})
    with pytest.raises(ValueError, match="stores"):
        extract.run_extract(awkward.source, "sales", {"customers": []})
    with pytest.raises(TypeError, match="must be text"):
        extract.run_extract(awkward.source, "sales", {"customers": [7], "stores": []})


def test_count_orders_sorts_by_date_and_reports_invalid_timestamps(awkward):
    result = extract.count_orders(
        awkward.source,
        awkward.source.read("experiment_plan"),
        datetime.date(2025, 2, 25),
    )
    dates = [row.order_date for row in result.counts.collect()]
    assert dates == sorted(dates) and dates[0] == datetime.date(2025, 2, 25)
    invalid_rows_sql = f"FROM ({ORDER_LINES}) WHERE {IN_PLAN} AND created_at_ym >= '202502' AND order_date IS NULL"
    assert result.n_unusable_times == len(awkward.frame(invalid_rows_sql)) > 0
