"""Read and write the experiment plan and series configuration as JSON, JSON Lines or YAML.

In config files, ``all_skus`` is named ``all`` and each validation window is a pair of dates::

    - customer_id: acme
      store_id: web
      all: false
      sku_list: [00123, TEA-7]  # unquoted digits are read as strings
      validation_windows: [[2024-09-01, 2024-12-01]]

A location can be a file or a directory. Each JSON or YAML file is parsed in full by a single task, so large
configurations are split across multiple files.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    inline,
    struct,
    transform,
    when,
)

from shelfcast.columns import STORE_KEYS, VALIDATION_WINDOW_COLS
from shelfcast.functions.parsing import require_parsed
from shelfcast.sources.formats import JSON_LINES
from shelfcast.sources.schemas import TABLES

FILE_FORMATS = ("json", "jsonl", "yaml")
RECORDS_PER_FILE = 1000

_PLAN_RECORD_SCHEMA = """customer_id string, store_id string, `all` string, sku_list array<string>,
    validation_windows array<array<string>>"""


def infer_file_format(location: str) -> str:
    """Infer the file format from the extension. Directories default to JSON Lines."""
    return {"json": "json", "yaml": "yaml", "yml": "yaml"}.get(
        location.rpartition(".")[2], "jsonl"
    )


def read_plan(
    spark: SparkSession, location: str, file_format: str | None = None
) -> DataFrame:
    """Read the plan using the ``experiment_plan`` schema. An invalid date or boolean fails the job."""

    def parse_window(bounds: Column) -> Column:
        raw_dates = (get(bounds, 0), get(bounds, 1))
        dates = (
            require_parsed(raw.try_cast("date"), raw, "A window bound is not a date")
            for raw in raw_dates
        )
        return when(
            bounds.isNotNull(),
            struct(
                *(date.alias(name) for date, name in zip(dates, VALIDATION_WINDOW_COLS))
            ),
        )

    all_skus = col("all")
    return _read_records(spark, location, file_format, _PLAN_RECORD_SCHEMA).select(
        *STORE_KEYS,
        require_parsed(
            all_skus.try_cast("boolean"), all_skus, "'all' is neither true nor false"
        ).alias("all_skus"),
        "sku_list",
        transform("validation_windows", parse_window).alias("validation_windows"),
    )


def write_plan(plan_df: DataFrame, output_dir: str, file_format: str) -> None:
    """Write the plan to a new directory, in the layout that ``read_plan`` expects."""

    def serialize_window(window: Column) -> Column:
        return when(
            window.isNotNull(),
            array(*(window[bound].cast("string") for bound in VALIDATION_WINDOW_COLS)),
        )

    windows = transform("validation_windows", serialize_window).alias(
        "validation_windows"
    )
    _write_records(
        plan_df.select(*STORE_KEYS, col("all_skus").alias("all"), "sku_list", windows),
        output_dir,
        file_format,
    )


def read_series_config(
    spark: SparkSession, location: str, file_format: str | None = None
) -> DataFrame:
    """Read the series configuration using the ``series_config`` schema."""
    return _read_records(spark, location, file_format, TABLES["series_config"].columns)


def write_series_config(
    config_df: DataFrame, output_dir: str, file_format: str
) -> None:
    """Write the series configuration to a new directory for manual editing."""
    _write_records(
        config_df.select(TABLES["series_config"].required), output_dir, file_format
    )


def _read_records(
    spark: SparkSession, location: str, file_format: str | None, schema: str
) -> DataFrame:
    """Read records with the given schema, ignoring unknown keys. A malformed file fails the job."""
    match file_format or infer_file_format(location):
        case "jsonl":
            return spark.read.json(location, schema, mode="FAILFAST")
        case "json":
            return spark.read.json(
                location, schema, mode="FAILFAST", multiLine=True, encoding="UTF-8"
            )
        case "yaml":
            records_df = spark.read.text(location, wholetext=True).mapInArrow(
                _yaml_to_json, "record string"
            )
            return records_df.select(
                inline(array(from_json("record", schema, {"mode": "FAILFAST"})))
            )
    raise ValueError(f"Unknown file format {file_format!r}; use one of {FILE_FORMATS}")


def _yaml_to_json(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    class StringLoader(getattr(yaml, "CSafeLoader", yaml.SafeLoader)):
        """Load non-null scalars as strings. Implicit typing would turn SKU 00123 into 83 and SKU NO into false."""

        yaml_implicit_resolvers = {}

    StringLoader.add_implicit_resolver(
        "tag:yaml.org,2002:null", re.compile(r"(~|null|Null|NULL|)\Z"), None
    )
    StringLoader.add_implicit_resolver(
        "tag:yaml.org,2002:merge", re.compile(r"<<\Z"), ["<"]
    )
    for batch in batches:
        for text in batch["value"]:
            records = yaml.load(text.as_py(), StringLoader) or []
            if not isinstance(records, list):
                raise ValueError("A configuration file must hold a list of records")
            yield pa.record_batch(
                {"record": pa.array(map(json.dumps, records), pa.string())}
            )


def _write_records(df: DataFrame, output_dir: str, file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {FILE_FORMATS}"
        )
    if file_format == "jsonl":
        df.write.save(output_dir, JSON_LINES.name, **JSON_LINES.write_options)
        return

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, RECORDS_PER_FILE):
                chunk = batch.slice(start, RECORDS_PER_FILE).to_pylist()
                yield pa.record_batch(
                    {"value": [_serialize_records(chunk, file_format)]}
                )

    documents_df = df.mapInArrow(serialize_batches, "value string")
    documents_df.write.option("maxRecordsPerFile", 1).text(output_dir)


def _serialize_records(records: list[dict], file_format: str) -> str:
    if file_format == "json":
        return json.dumps(records, indent=2, ensure_ascii=False)
    dumper = getattr(yaml, "CSafeDumper", yaml.SafeDumper)
    return yaml.dump(records, Dumper=dumper, allow_unicode=True, sort_keys=False)
