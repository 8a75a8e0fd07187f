"""Strict parsers for string columns. Each parser returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    raise_error,
    when,
)

from shelfcast.functions.numbers import finite_or_null

MILLIS_PER_DAY = 86_400_000

_ISO_DATE = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_EPOCH_MILLIS = r"\A[0-9]{1,13}\z"
_DECIMAL = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_MISSING_MARKER = r"(?i)\A(NA|N/A|NaN)?\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, from 1900 onward."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_epoch_millis_date(text: Column) -> Column:
    """Parse epoch milliseconds (1 to 13 digits) into a UTC date."""
    epoch_days = call_function("div", text.try_cast("long"), lit(MILLIS_PER_DAY))
    return when(
        text.rlike(_EPOCH_MILLIS), date_from_unix_date(epoch_days.try_cast("int"))
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent. A plain cast would also accept '12d' or 'inf'."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def is_missing_marker(text: Column) -> Column:
    """Check whether the string represents a missing value: null, empty, NA, N/A or NaN."""
    return text.isNull() | text.rlike(_MISSING_MARKER)


def require_parsed(parsed: Column, raw: Column, error_prefix: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``raw`` value could not be parsed."""
    message = concat(lit(f"{error_prefix}: "), raw.cast("string"))
    return coalesce(parsed, when(raw.isNotNull(), raise_error(message)))
