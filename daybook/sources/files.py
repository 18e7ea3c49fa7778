"""Distributed file operations on DataFrames that hold one row per file.

Spark's built-in readers are unsuitable for incoming files: they index every file on the driver,
skip empty files and names starting with ``_`` or ``.``, and fail on names containing a colon.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    explode,
    greatest,
    left,
    length,
    lit,
    nullif,
    replace,
    sequence,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.sources import storage

PATH = "path"
FOLDER = "folder"
FILE_NAME = "file_name"
BYTE_COUNT = "byte_count"
MODIFIED_AT = "modified_at"
LINE = "line"

# Target input size per task. Larger files are split across tasks.
SPLIT_BYTES = 128 << 20

_BATCH_BYTES = 1 << 20
_LISTING_SCHEMA = pa.schema(
    [
        (FOLDER, pa.string()),
        (FILE_NAME, pa.string()),
        (BYTE_COUNT, pa.int64()),
        (MODIFIED_AT, pa.timestamp("us", "UTC")),
    ]
)


def list_files(
    spark: SparkSession, root: str, folders: Iterable[str] = ("",)
) -> DataFrame:
    """Return one row per file in ``folders`` under ``root``, regardless of name or size.

    The listing is recomputed on every action, so materialize it before moving the files.
    """
    subdirs = list(folders)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            entries = storage.list_file_entries(f"{root}/{subdirs[index]}")
            rows = pa.array(
                [(subdirs[index], *entry) for entry in entries],
                pa.struct(_LISTING_SCHEMA),
            )
            yield pa.RecordBatch.from_struct_array(rows)

    num_tasks = min(max(len(subdirs), 1), spark.sparkContext.defaultParallelism)
    listing_df = spark.range(0, len(subdirs), 1, num_tasks).mapInArrow(
        list_entries, from_arrow_schema(_LISTING_SCHEMA)
    )
    return listing_df.withColumn(
        PATH, join_path(root, nullif(FOLDER, lit("")), col(FILE_NAME))
    )


def read_lines(
    files: DataFrame, metadata_cols: Iterable[str], skip_header: bool = False
) -> DataFrame:
    """Read each non-blank ``line`` of the listed files, along with its file's ``metadata_cols``.

    Lines end in LF or CRLF and may be of any length. A blank line is empty or contains only spaces.
    A leading byte-order mark is dropped, as is the first non-blank line if ``skip_header`` is set.
    """
    metadata_cols, split_bytes = list(metadata_cols), SPLIT_BYTES

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, chunks, buffered_bytes = [], [], 0
            for index, split in enumerate(
                batch.select([PATH, "start", "end"]).to_pylist()
            ):
                for chunk in storage.read_line_chunks(*split.values(), skip_header):
                    indices.append(index)
                    chunks.append(chunk)
                    if (buffered_bytes := buffered_bytes + len(chunk)) >= _BATCH_BYTES:
                        yield batch.select(metadata_cols).take(indices).append_column(
                            LINE, pa.array(chunks)
                        )
                        indices, chunks, buffered_bytes = [], [], 0
            if indices:
                yield batch.select(metadata_cols).take(indices).append_column(
                    LINE, pa.array(chunks)
                )

    start_offsets = sequence(
        lit(0), greatest(col(BYTE_COUNT) - 1, lit(0)), lit(split_bytes)
    )
    end_offset = col("start") + split_bytes
    splits_df = files.withColumn("start", explode(start_offsets)).select(
        *metadata_cols,
        PATH,
        "start",
        when(end_offset < col(BYTE_COUNT), end_offset).alias("end"),
    )
    (total_bytes,) = files.agg(F.sum(BYTE_COUNT)).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil((total_bytes or 0) / split_bytes))
    schema = files.select(*metadata_cols, lit(None).cast("binary").alias(LINE)).schema
    chunks_df = splits_df.repartition(num_tasks, PATH, "start").mapInArrow(
        read_splits, schema
    )

    line = col(LINE)
    lines_df = chunks_df.withColumn(LINE, explode(F.split(line.cast("string"), "\n")))
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return lines_df.withColumn(LINE, line_without_cr).where(trim(line) != "")


def join_path(root: str, *parts: Column) -> Column:
    """Join ``root`` and ``parts`` into a path, skipping null parts."""
    return concat_ws("/", lit(root), *parts)


def input_file_path(num_segments: int) -> Column:
    """Return the last ``num_segments`` segments of each row's source path in a file scan."""
    encoded_path = substring_index("_metadata.file_path", "/", -num_segments)
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def repartition_files(files: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a file listing across all cores; Spark would give so little data one task."""
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, partition_col
    )


def for_each_file(files: DataFrame, func: Callable[..., None], *args: Column) -> None:
    """Call an idempotent ``func`` with each row's ``args``, in order within each partition."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                func(*(value.as_py() for value in values))
        yield from ()

    aliased_args = (arg.alias(f"argument_{n}") for n, arg in enumerate(args))
    files.select(*aliased_args).mapInArrow(process_batches, "nothing boolean").collect()


def move_files(files: DataFrame, source: Column, target: Column) -> None:
    """Move one file or directory per row, on the executors. Completed moves are skipped."""
    for_each_file(files, storage.move, source, target)


def write_files(files: DataFrame, path: Column, content: Column) -> None:
    """Write one new file per row, on the executors. Text is encoded as UTF-8."""
    for_each_file(files, storage.publish, path, content.cast("binary"))


def first_line(path: Column | str) -> Column:
    """Return the first non-blank line of each file, or null if it cannot be opened."""
    return _map_files(storage.first_line, path)


def sha256(path: Column | str) -> Column:
    """Compute the SHA-256 checksum of each file. Files are streamed, so they may be of any size."""
    return _map_files(storage.sha256, path)


def _map_files(read_file: Callable[[str], str | None], path: Column | str) -> Column:
    def read_batch(paths: pa.Array) -> pa.Array:
        return pa.array(
            [read_file(file_path) for file_path in paths.to_pylist()], pa.string()
        )

    return arrow_udf(read_batch, "string").asNondeterministic()(path)
