"""Tests that jobs avoid redundant work, such as refitting a fold or unnecessarily shuffling stored models."""

import pytest
from shelfcast.operators.panel import build_panel
from tests.helpers import january, create_table_df, settings, make_shuffle_row_counter


def test_appends_rows_with_new_keys_without_shuffling_them(spark, work):
    def make_predictions(*run_ids):
        rows = [
            (run_id, "acme", "web", "tea", i, january(1), 1.0, 1.0)
            for run_id in run_ids
            for i in range(1000)
        ]
        return create_table_df(spark, "validation_predictions", rows)

    table = work.table("validation_predictions")
    table.append_missing(make_predictions("first"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        count_shuffled_rows = make_shuffle_row_counter(spark)
        table.append_missing(make_predictions("second"))
        assert count_shuffled_rows() < 500
    table.append_missing(make_predictions("second", "third"))
    assert dict(table.read().groupBy("run_id").count().collect()) == {
        "first": 1000,
        "second": 1000,
        "third": 1000,
    }
