"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook import Store

TABLES = (
    "load_runs",
    "landing_files",
    "staged_transactions",
    "cleaned_history",
    "events",
)
AS_OF = date(2025, 5, 25)
HEADER = "transaction_id,customer_id,product_id,amount,transaction_date"
UTC_TIMESTAMP = pa.timestamp("us", "UTC")
STAGED_SCHEMA = pa.schema(
    {
        "transaction_id": pa.string(),
        "customer_id": pa.string(),
        "product_id": pa.string(),
        "amount": pa.float64(),
        "transaction_date": UTC_TIMESTAMP,
        "run_id": pa.int64(),
    }
)
# Force the query plans used for inputs too large to broadcast or coalesce.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}

# Test jobs are too short to benefit from the optimizing JIT compiler or parallel GC.
_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC -Xmn256m"
)


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session with task retries and a non-UTC zone to expose time zone bugs."""
    conf = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = SparkSession.builder.master("local[3,2]").config(map=conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def at(text: str) -> datetime:
    """Parse an ISO timestamp into the naive UTC form returned by ``collect_rows``."""
    return datetime.fromisoformat(text)


def make_transaction(
    transaction: str | None = "T1",
    customer: str | None = "C1",
    product: str | None = "P1",
    amount: float | None = 10.0,
    time: str | None = "2025-05-20 10:00",
    run: int = 1,
) -> tuple:
    """Build a staged transaction row with valid defaults."""
    return transaction, customer, product, amount, time and at(time), run


def staged(spark: SparkSession, *transactions: tuple) -> DataFrame:
    """Create a DataFrame of staged transactions."""
    return spark.createDataFrame(make_arrow_table(transactions, STAGED_SCHEMA))


def make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def write_landing_file(store: Store, name: str, *lines: str) -> Path:
    """Write the given lines to a file in the landing directory."""
    path = Path(store.landing, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return path


def read_files_recursively(root_dir: str, pattern: str = "*") -> dict[str, bytes]:
    """Return the contents of matching files under ``root_dir``, keyed by relative path."""
    paths = (path for path in Path(root_dir).rglob(pattern) if path.is_file())
    return {str(path.relative_to(root_dir)): path.read_bytes() for path in paths}


def read_archived_files(store: Store) -> dict[str, bytes]:
    """Return the contents of archived files, keyed by file name."""
    return {
        Path(path).name: content
        for path, content in read_files_recursively(store.archive).items()
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns."""
    rows = sorted(collect_rows(df.select(*columns)), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    table = df.toArrow()
    columns = (
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns, strict=True))


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def run_sql(query: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the dataset in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert rows match in any order. NaN equals NaN, and float summation error is tolerated."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair) for pair in pairs
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def _to_naive_utc(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key that compares floats last, so rounding error does not reorder rows."""
    non_floats = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (1, 0.0) if math.isnan(value) else (0, value) for value in floats
    ]
