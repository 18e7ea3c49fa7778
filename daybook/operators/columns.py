"""Schema validation for file headers and DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, array_join, coalesce, col, lit

from daybook.functions.days import ntz_to_utc
from daybook.functions.lines import parse_header

HEADER = "header"
MISSING_COLUMNS = "missing_columns"
ACCEPTED = "accepted"


class MissingColumnsError(ValueError):
    """Raised when a DataFrame lacks required columns, which are listed in ``missing``."""

    def __init__(self, missing: Sequence[str]) -> None:
        super().__init__(f"missing required columns: {', '.join(missing)}")
        self.missing = list(missing)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise if ``df`` lacks a required column. Case-sensitive; ignores order and extra columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(missing)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema``. Timezone-naive values are interpreted as UTC."""
    require_columns(df, schema)
    actual_types = dict(df.dtypes)

    def cast_column(name: str, dtype: str) -> Column:
        if dtype == "timestamp" and actual_types[name] in ("timestamp_ntz", "date"):
            return ntz_to_utc(col(name).cast("timestamp_ntz"))
        return col(name).cast(dtype)

    casts = {
        name: cast_column(name, dtype)
        for name, dtype in schema.items()
        if actual_types[name] != dtype
    }
    return df.select(*schema).withColumns(casts)


def check_headers(files_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Validate the ``header`` line of each file.

    Adds ``missing_columns`` (required names absent from the header) and ``accepted``. Fields are
    mapped by position, so a header is accepted only if it starts with the required names in the
    given order.
    """
    header_names = parse_header(coalesce(HEADER, lit("")))
    expected = array(*map(lit, required))
    return files_df.withColumns(
        {
            MISSING_COLUMNS: array_join(array_except(expected, header_names), ","),
            ACCEPTED: F.slice(header_names, 1, len(required)) == expected,
        }
    )
