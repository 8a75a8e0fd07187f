"""Schema enforcement for DataFrames."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from shelfcast.functions.parsing import is_missing_marker, require_parsed
from shelfcast.sources.schemas import TableSpec


class SchemaError(ValueError):
    """Raised when a required column is missing or a column cannot be cast to its declared type."""


def conform_to_schema(df: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """Select the declared columns from ``df`` and cast them to their declared types.

    A missing required column is an error: Spark's readers would fill it with nulls, leaving models with no data to
    train on. Mismatched types, such as numbers stored as strings, are cast. Markers such as N/A become null, and
    any other value that cannot be cast, such as a fractional value in an integer column, fails the job.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if missing := [name for name in spec.required if name not in source_types]:
        raise SchemaError(f"{table_name} lacks the columns {missing}")

    columns = []
    for field in spec.schema:
        name, target_type = field.name, field.dataType
        if name not in source_types:
            columns.append(lit(None).cast(target_type).alias(name))
        elif source_types[name].simpleString() == target_type.simpleString():
            columns.append(name)
        else:
            columns.append(
                _cast_to_declared_type(
                    col(name), source_types[name], target_type, f"{table_name}.{name}"
                ).alias(name)
            )
    try:
        return df.select(*columns)
    except AnalysisException as error:
        raise SchemaError(
            f"{table_name} cannot take its declared types: {error.getMessage()}"
        ) from error


def _cast_to_declared_type(
    value: Column, source_type: DataType, target_type: DataType, field_path: str
) -> Column:
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return transform(
            value,
            lambda item: _cast_to_declared_type(
                item, source_type.elementType, target_type.elementType, field_path
            ),
        )
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        if missing := [
            field for field in target_type.names if field not in source_type.names
        ]:
            raise SchemaError(f"{field_path} lacks the fields {missing}")
        fields = [
            _cast_to_declared_type(
                value[f.name],
                source_type[f.name].dataType,
                f.dataType,
                f"{field_path}.{f.name}",
            ).alias(f.name)
            for f in target_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(source_type, StringType):
        value = when(~is_missing_marker(value), value)
    converted = value.try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        converted = when(converted == value, converted)
    return require_parsed(
        converted, value, f"{field_path} is not a valid {target_type.simpleString()}"
    )
