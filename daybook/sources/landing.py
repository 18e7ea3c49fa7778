"""Discover CSV files in a directory and parse them into typed rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    isnull,
    lit,
    size,
    substring_index,
)

from daybook.feed import RUN_ID, Feed, to_ddl
from daybook.functions.lines import FIELD_PARSERS, split_raw_fields, unquoted
from daybook.functions.rules import any_of
from daybook.operators.columns import HEADER, check_headers
from daybook.sources import storage
from daybook.sources.files import (
    FILE_NAME,
    FOLDER,
    LINE,
    PATH,
    first_line,
    list_files,
    read_lines,
    repartition_files,
)

CSV_SUFFIX = ".csv"
RUN_FOLDER_PREFIX = f"{RUN_ID}="
FIELDS = "_fields"


def csv_schema(columns: Mapping[str, str]) -> str:
    """Return the DDL schema for the ordered CSV ``columns``, rejecting unsupported types."""
    unsupported = [
        f"{name} ({dtype})"
        for name, dtype in columns.items()
        if dtype not in FIELD_PARSERS
    ]
    if unsupported:
        raise ValueError(
            f"CSV columns must be {', '.join(FIELD_PARSERS)}: {', '.join(unsupported)}"
        )
    return to_ddl(columns)


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV files in ``folder``, non-recursively."""
    return filter_csv_files(list_files(spark, folder)).drop(FOLDER)


def list_csv_files_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV files in the ``run_id=N`` subdirectories of ``folder``, with their run IDs."""
    run_dirs = [
        name
        for name in storage.list_subfolders(folder)
        if name.startswith(RUN_FOLDER_PREFIX)
    ]
    files = filter_csv_files(list_files(spark, folder, run_dirs))
    return files.withColumn(
        RUN_ID, substring_index(FOLDER, "=", -1).cast("bigint")
    ).drop(FOLDER)


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep the files whose name ends in ``.csv`` (case-sensitive)."""
    return files.filter(col(FILE_NAME).endswith(CSV_SUFFIX))


def run_folder() -> Column:
    """Return the ``run_id=N`` directory name for each row."""
    return concat(lit(RUN_FOLDER_PREFIX), col(RUN_ID).cast("string"))


def inspect_headers(files: DataFrame, feed: Feed) -> DataFrame:
    """Validate each file's header, adding ``header``, ``missing_columns`` and ``accepted``.

    The header is null if the file cannot be opened.
    """
    headers_df = repartition_files(files, PATH).withColumn(HEADER, first_line(PATH))
    return check_headers(headers_df, list(feed.columns))


def read_rows(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse the listed files into typed rows with their ``file_name`` and run ID, if present.

    Fields map to columns by position, regardless of the header. Empty, missing and unparseable
    fields become null and extra fields are dropped, so every data line produces a row.
    """
    return _read_split_lines(files).select(
        *typed_fields(feed), *_metadata_columns(files)
    )


def read_malformed_lines(files: DataFrame, feed: Feed) -> DataFrame:
    """Return lines with a wrong field count or an unparseable value, plus their parsed columns."""
    parsed_df = _read_split_lines(files).select("*", *typed_fields(feed))
    has_parse_error = any_of(
        isnull(name) & (_field_at(index) != "")
        for index, (name, dtype) in enumerate(feed.columns.items())
        if dtype != "string"
    )
    return parsed_df.filter((size(FIELDS) != len(feed.columns)) | has_parse_error).drop(
        FIELDS
    )


def typed_fields(feed: Feed) -> list[Column]:
    """Return the feed's typed columns, parsed by position from the raw ``FIELDS`` array."""
    return [
        FIELD_PARSERS[dtype](_field_at(index)).alias(name)
        for index, (name, dtype) in enumerate(feed.columns.items())
    ]


def _field_at(index: int) -> Column:
    return unquoted(get(FIELDS, index))


def _metadata_columns(files: DataFrame) -> list[str]:
    return [name for name in (RUN_ID, FILE_NAME) if name in files.columns]


def _read_split_lines(files: DataFrame) -> DataFrame:
    lines_df = read_lines(files, _metadata_columns(files), skip_header=True)
    # Wrap the split in a generator so Spark does not re-evaluate it in each downstream filter.
    return lines_df.withColumn(FIELDS, explode(array(split_raw_fields(col(LINE)))))
