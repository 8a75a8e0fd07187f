"""File formats and the read/write options needed for lossless round trips."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def load(self, spark: SparkSession, location: str) -> DataFrame:
        """Load a DataFrame using the files' own schema. All CSV columns are read as strings."""
        return spark.read.load(location, self.name, **self.read_options)


PARQUET = FileFormat("parquet")
ORC = FileFormat("orc")

# A row can hold an entire forest model. Small row groups keep a reader from loading thousands of them at once.
MODEL_PARQUET = FileFormat("parquet", write_options={"parquet.block.size": 16 << 20})

JSON_LINES = FileFormat(
    "json",
    read_options={"mode": "FAILFAST"},
    write_options={"encoding": "UTF-8", "ignoreNullFields": False},
)

_CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless nullValue is a sentinel
# that never occurs in the data. Multiline CSV files are not splittable, so the records per file are capped.
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    },
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 2_000_000,
    },
)
