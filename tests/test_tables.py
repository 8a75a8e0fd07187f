"""Tests for schema enforcement, table commits and the shared checkpoint directory."""

import csv
import math
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from shelfcast.jobs.extract import run_extract
from shelfcast.operators.panel import clean_calendar
from shelfcast.session import (
    CHECKPOINT_DIR,
    run_concurrently,
    materialize,
    new_scratch_path,
    short_lived_stages,
    tune,
)
from shelfcast.sources import files
from shelfcast.sources.conform import SchemaError, conform_to_schema
from shelfcast.sources.formats import CSV, JSON_LINES
from shelfcast.sources.schemas import TABLES, TableSpec
from shelfcast.sources.tables import Export, Table
from shelfcast.sources.warehouse import INPUT_FORMATS, Database, Warehouse
from tests.awkward_tables import SKUS
from tests.helpers import (
    assert_same_rows,
    january,
    get_physical_plan,
    create_table_df,
    settings,
    stopped_before_commit,
)

SCHEMA = "name string, value double"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "things"), TableSpec(SCHEMA, key=["name"]))


@pytest.fixture
def things(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_unwritten_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("name", "string"), ("value", "double")]
    assert table.read().isEmpty()


def test_append_merge_replace_and_compact(table, things):
    table.replace(
        things(("a", 1.0), ("a", 2.0), ("b", 3.0), (None, 4.0)), {"made": "by hand"}
    )
    original_df = table.read()
    table.merge(things(("a", 5.0), (None, 6.0)))
    table.append(things(("a", 7.0)))
    table.append_missing(things(("b", 8.0), ("c", 9.0)))
    expected = [("a", 5.0), ("a", 7.0), ("b", 3.0), ("c", 9.0), (None, 6.0)]
    assert_same_rows(table.read(), expected)

    table.compact()
    assert_same_rows(table.read(), expected)
    assert "Join" not in get_physical_plan(table.read())
    assert table.properties() == {"made": "by hand"}

    table.replace(things(("z", 0.0)))
    assert_same_rows(table.read(), [("z", 0.0)])
    assert original_df.count() == 4


def test_consecutive_merges_are_compacted_and_stay_idempotent(table, things):
    table.replace(things(("a", 0.0), ("b", 0.0)), {"made": "by hand"})
    with mock.patch("shelfcast.sources.tables.MAX_SMALL_COMMITS", 3):
        for batch in (1, 2, 3, 2):
            table.once(f"batch {batch}").merge(things(("a", float(batch))))
    assert [commit.kind for commit in table.commits()] == [
        "replace",
        "merge",
        "merge",
        "merge",
        "replace",
    ]
    assert_same_rows(table.read(), [("a", 3.0), ("b", 0.0)])
    assert table.properties() == {"made": "by hand"}


def test_small_merges_are_compacted_without_full_table_rewrite(spark, table, things):
    table.replace(spark.range(20_000).selectExpr("string(id) AS name", "0D AS value"))
    with mock.patch("shelfcast.sources.tables.MAX_SMALL_COMMITS", 2):
        for value, name in enumerate(["1", "2", "1", "new", "2"], start=1):
            table.merge(things((name, float(value))))
    assert [commit.kind for commit in table.commits()] == [
        "replace",
        *["merge", "merge", "fold"] * 2,
        "merge",
    ]
    assert (
        table.read_commit(table.commits()[-2]).count() == 3
        and table.read().count() == 20_001
    )
    assert_same_rows(
        table.read().filter("value > 0"), [("1", 3.0), ("new", 4.0), ("2", 5.0)]
    )


def test_consecutive_appends_are_compacted_and_keep_duplicate_keys(
    spark, table, things
):
    table.append(spark.range(20_000).selectExpr("string(id) AS name", "0D AS value"))
    with mock.patch("shelfcast.sources.tables.MAX_SMALL_COMMITS", 2):
        commits = [
            table.once(f"batch {n}").append(things(("1", float(n))))
            for n in (1, 2, 3, 4, 5, 2)
        ]
    assert [commit.kind for commit in table.commits()] == [
        "append",
        *["append", "append", "bundle"] * 2,
        "append",
    ]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3
    assert table.read().count() == 20_005 and "Join" not in get_physical_plan(
        table.read()
    )
    assert_same_rows(
        table.read().filter("name = '1'"), [("1", float(n)) for n in range(6)]
    )
    assert_same_rows(table.read_commit(commits[-1]), [("1", 2.0)])


@pytest.mark.parametrize(
    ("first", "then", "values"),
    [("merge", "append", [2.0, 3.0, 4.0]), ("append", "merge", [4.0])],
)
def test_compaction_preserves_order_of_appends_and_merges(
    spark, table, things, first, then, values
):
    table.replace(spark.range(20_000).selectExpr("string(id) AS name", "0D AS value"))
    with mock.patch("shelfcast.sources.tables.MAX_SMALL_COMMITS", 2):
        for value, write_method in enumerate([first, first, then, then], start=1):
            getattr(table, write_method)(
                things(("1", float(value)), (f"new {value}", 0.0))
            )
    assert table.commits()[
        -1
    ].kind == "replace" and table.read().count() == 20_003 + len(values)
    assert_same_rows(
        table.read().filter("name = '1'"), [("1", value) for value in values]
    )


@pytest.mark.parametrize(
    "stored", [CSV, JSON_LINES], ids=lambda file_format: file_format.name
)
def test_export_overwrites_previous_output_and_keeps_unrelated_files(
    spark, tmp_path, things, stored
):
    export_dir = tmp_path / "an export, to replace"
    export = Export(spark, str(export_dir), TableSpec(SCHEMA, file_format=stored))
    export.replace(things(*((f"old {n}", 1.0) for n in range(20))).repartition(4))
    (export_dir / "_notes.txt").write_text("not ours")
    export.replace(things(("new", 2.0)).coalesce(1))

    raw_df = spark.read.load(
        str(export_dir), stored.name, header=True, inferSchema=True
    )
    assert raw_df.columns == [
        "name",
        "value",
    ] and raw_df.collect() == export.read().collect() == [("new", 2.0)]
    assert (export_dir / "_notes.txt").read_text() == "not ours"
    export.replace(export.read().union(things(("newer", 3.0))))
    assert_same_rows(export.read(), [("new", 2.0), ("newer", 3.0)])


def test_uncommitted_write_is_invisible_and_labelled_write_is_idempotent(table, things):
    table.replace(things(("a", 1.0)))
    with stopped_before_commit("things"):
        table.once("load").append(things(("b", 2.0)))
    assert_same_rows(table.read(), [("a", 1.0)])
    for _ in range(2):
        table.once("load").append(things(("b", 2.0)))
    assert_same_rows(table.read(), [("a", 1.0), ("b", 2.0)])


def test_shard_count_scales_with_write_size_and_lookup_spans_commits(
    spark, tmp_path, things
):
    spec = TableSpec(SCHEMA, lookup_by=["name"], n_shards=32, rows_per_shard=10)
    table = Table(spark, str(tmp_path / "things"), spec)
    sizes = [10, 35, 1000, 0]
    commits = [
        table.append(things(*((f"item {i}", float(size)) for i in range(size))))
        for size in sizes
    ]
    assert [
        len(list(tmp_path.glob(f"things/commit={c.number}/shard=*"))) for c in commits
    ] == [1, 4, 32, 0]
    for i in (0, 3, 9, 20, 34, 999, 1000):
        assert_same_rows(
            table.lookup(f"item {i}"),
            [(f"item {i}", float(size)) for size in sizes if i < size],
        )
    assert "PartitionFilters: [shard" in get_physical_plan(table.lookup("item 3"))


def test_lookup_prunes_to_one_shard(spark, tmp_path, things):
    table = Table(
        spark, str(tmp_path / "things"), TableSpec(SCHEMA, lookup_by=["name"])
    )
    table.replace(things(*((sku, 1.0) for sku in SKUS)))
    for name in ("", 'a,"b"\nc', "tin "):
        assert_same_rows(table.lookup(name), [(name, 1.0)])
    assert "PartitionFilters: [isnotnull(shard" in get_physical_plan(
        table.lookup("tin")
    )


def test_csv_round_trip_preserves_edge_case_strings_and_numbers(
    spark, tmp_path, things
):
    names = [
        *SKUS,
        None,
        " ",
        "\n",
        "\r",
        '""',
        "\\N",
        "\x00",
        "a\x00b",
        "﻿a",
        "name",
        "x" * 100_000,
    ]
    values = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    rows = [(name, value) for name in names for value in values]
    table = Table(spark, str(tmp_path / "export"), TableSpec(SCHEMA, file_format=CSV))
    table.replace(things(("earlier", 1.0)))
    commit_dir = table.folder(table.replace(things(*rows)))
    assert_same_rows(table.read(), rows, tolerance=0)

    parsed_names = []
    for path in Path(commit_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            parsed_names += [record["name"] for record in csv.DictReader(file)]
    assert sorted(parsed_names) == sorted(name or "" for name, _ in rows)


def test_append_to_input_table_keeps_existing_rows(spark, work):
    create_table_df(spark, "store_items", [("c", "s", "1")]).write.parquet(
        f"{work.root}/store_items.parquet"
    )
    work.writable("store_items").append(
        create_table_df(spark, "store_items", [("c", "s", "2")])
    )
    assert_same_rows(work.read("store_items"), [("c", "s", "1"), ("c", "s", "2")])


@pytest.mark.parametrize(
    "stored", INPUT_FORMATS, ids=lambda file_format: file_format.name
)
def test_input_table_reads_identically_in_every_format(awkward, work, stored):
    calendar_df = awkward.source.read("promo_calendar")
    reordered_df = calendar_df.select(calendar_df.columns[::-1])
    reordered_df.write.save(
        f"{work.root}/promo_calendar.{stored.name}", stored.name, **stored.write_options
    )
    assert_same_rows(
        clean_calendar(work.read("promo_calendar")), clean_calendar(calendar_df)
    )
    with pytest.raises(FileNotFoundError, match="daily_sales"):
        work.read("daily_sales")


def test_catalog_read_applies_name_mappings_and_prunes_month_partitions(
    spark, awkward, tmp_path
):
    order_items_df = awkward.source.read("order_items").withColumnRenamed(
        "store_id", "shop"
    )
    order_items_df.write.saveAsTable(
        "raw_lines", path=str(tmp_path / "lines"), partitionBy="created_at_ym"
    )
    database = Database(
        spark, "default", {"order_items": "raw_lines"}, {"store_id": "shop"}
    )
    scope = {"customers": ["o'hara", "#b"], "stores": "web"}
    counts_df = run_extract(database, "orders", scope)
    assert "PartitionFilters: [isnotnull(created_at_ym" in get_physical_plan(counts_df)
    assert_same_rows(counts_df, run_extract(awkward.source, "orders", scope))
    assert not counts_df.isEmpty()


def test_string_columns_are_cast_to_declared_types_or_raise(spark):
    def conform_sales(sellout):
        schema = ", ".join(f"{name} string" for name in TABLES["daily_sales"].required)
        raw_df = spark.createDataFrame(
            [("c", "s", "007", "2025-01-02", sellout, None)], schema
        )
        return conform_to_schema(raw_df, TABLES["daily_sales"], "daily_sales").select(
            raw_df.columns
        )

    assert_same_rows(conform_sales("1.5"), [("c", "s", "007", january(2), 1.5, None)])
    assert conform_sales("N/A").first().sellout is None
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        PySparkException, match="sellout.*1,5"
    ):
        conform_sales("1,5").collect()


def test_int_cast_rejects_fractional_values(spark, things):
    assert conform_to_schema(
        things(("a", 2.0), ("b", None)), TableSpec("value int"), "t"
    ).collect() == [(2,), (None,)]
    with pytest.raises(PySparkException, match="t.value is not a valid int"):
        conform_to_schema(things(("a", 0.9)), TableSpec("value int"), "t").collect()


@pytest.mark.parametrize(
    ("declared", "found", "complaint"),
    [
        ("a int, b int", "a int", r"lacks the columns \['b'\]"),
        ("a double", "a array<int>", "cannot take its declared types"),
        ("a struct<b int, c int>", "a struct<b int>", r"lacks the fields \['c'\]"),
    ],
)
def test_incompatible_schemas_are_rejected(spark, declared, found, complaint):
    with pytest.raises(SchemaError, match=complaint):
        conform_to_schema(spark.createDataFrame([], found), TableSpec(declared), "t")


def test_nested_fields_are_matched_by_name(spark):
    df = spark.createDataFrame(
        [([("extra", 2, 1), None],)], "a array<struct<d string, c int, b int>>"
    )
    assert conform_to_schema(
        df, TableSpec("a array<struct<b int, c int>>"), "t"
    ).first().a == [(1, 2), None]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_only_checkpoints_created_inside_context_are_deleted(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_stages(spark):
        inner_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
        paths = [path for df in inner_dfs for path in df.inputFiles()]
        assert paths and all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(cluster_session, "stage")


def test_tune_preserves_explicit_config(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        assert tune(spark).conf.get("spark.sql.files.openCostInBytes") == "1m"


def test_opening_warehouse_does_not_change_session_config(spark, tmp_path):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Warehouse(session, str(tmp_path)).table("panel").read()
    assert session.conf.getAll == conf_before
