"""Column expressions that split CSV lines into fields and parse them into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

_FIELD_AND_COMMA = r'("[^"]*"|[^,]*),'
_QUOTED = r'(?s)\A"(.*)"\z'
# Accepted number and timestamp formats. Spark's casts allow more, such as a time without a date.
_NUMBER = r"\A(?: *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+|NaN|-?Inf)\z"
_DATE = r"\A\d{4}-\d\d-\d\d"
_DATE_AND_CLOCK = rf"{_DATE}[ T]\d\d:\d\d:[0-5]\d(?:\.\d++)?"


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving any enclosing quotes."""
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a field."""
    return when(field.startswith('"'), regexp_replace(field, _QUOTED, "$1")).otherwise(
        field
    )


def parse_header(header: Column) -> Column:
    """Parse a header line into unquoted column names, preserving case and whitespace."""
    return transform(split_raw_fields(header), unquoted)


def _parse_string(value: Column) -> Column:
    return when(value != "", value)


def _parse_double(value: Column) -> Column:
    return when(value.rlike(_NUMBER), value.try_cast("double"))


def _parse_timestamp(value: Column) -> Column:
    with_offset = (
        when(value.rlike(rf"{_DATE_AND_CLOCK}\z"), concat(value, lit("Z")))
        .when(value.rlike(rf"{_DATE}\z"), concat(value, lit("T00:00:00Z")))
        .when(value.rlike(rf"{_DATE_AND_CLOCK}(?:Z|[+-]\d\d:\d\d)\z"), value)
    )
    return with_offset.try_cast("timestamp")


# Parsers for the supported CSV column types. Each returns null for an empty or malformed field.
FIELD_PARSERS = {
    "string": _parse_string,
    "double": _parse_double,
    "timestamp": _parse_timestamp,
}
