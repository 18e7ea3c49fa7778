"""Expression helpers for operators implemented with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

_WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every reference, and per element in an array function.
    """
    return transform(array(value), body)[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(_WORD), 0)


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array.

    Uses a Hillis-Steele scan, because appending would copy the array for every element.
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(sums, lambda s, i: s + coalesce(get(sums, i - stride), lit(0)))

    def scan(items: Column) -> Column:
        max_exponent = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), items, scan_step)

    return let(values, scan)


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_values, candidate - 1) <= value, candidate).otherwise(
            count
        )

    max_exponent = log2(size(sorted_values) + 1).cast("int")
    return aggregate(sequence(max_exponent, lit(0)), lit(0), search_step)


def pack_row(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add ``temp_columns``, nesting all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in temp_columns.items())
    )


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``pack_row`` and add ``results``, overwriting by name."""
    inputs = {name: col("row")[name] for name in df.schema["row"].dataType.names}
    merged = {
        name.lower(): column.alias(name) for name, column in (inputs | results).items()
    }
    return df.select(*merged.values())
