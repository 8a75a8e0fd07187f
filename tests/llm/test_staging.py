"""Tests that removing rows by key gives the same result with and without a broadcast join."""

import pytest

from shelfcast.llm.jaccard_join import remove_near_duplicates
from shelfcast.llm.staging import row_key, anti_join_keys
from shelfcast.session import materialize
from tests.helpers import assert_same_rows, get_physical_plan, settings
from tests.llm.corpora import documents, prose, with_clashing_columns

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(("max_keys", "is_broadcast"), [(4, True), (3, False)])
def test_anti_join_removes_rows_at_and_above_broadcast_limit(
    spark, monkeypatch, max_keys, is_broadcast
):
    monkeypatch.setattr("shelfcast.llm.staging.MAX_BROADCAST_KEYS", max_keys)
    excluded_rows = [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    expected_rows = [(1, "other"), (None, "a"), (2, ""), (3, "b"), (3, "b")]
    excluded_keys_df = materialize(documents(spark, excluded_rows).select(row_key()))
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        filtered_df = anti_join_keys(
            with_clashing_columns(documents(spark, excluded_rows + expected_rows)),
            excluded_keys_df,
        )
        assert ("Broadcast" in get_physical_plan(filtered_df)) == is_broadcast
        assert_same_rows(
            filtered_df, with_clashing_columns(documents(spark, expected_rows))
        )


def test_removes_near_duplicates_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.jaccard_join.MAX_BROADCAST_KEYS", 0)
    expected_rows = [
        (1, prose(1, 50)),
        (2, prose(2, 50)),
        (3, None),
        (None, prose(1, 50)),
    ]
    duplicate_rows = [(2, prose(2, 50)), (7, prose(1, 49))]
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        deduped_df = remove_near_duplicates(
            documents(spark, duplicate_rows + expected_rows)
        )
        assert "Broadcast" not in get_physical_plan(deduped_df)
        assert_same_rows(deduped_df, documents(spark, expected_rows))
