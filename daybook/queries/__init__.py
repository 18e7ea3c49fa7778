"""Predefined jobs that run on a recorded dataset; see ``daybook.queries.recording``.

Each job takes a SparkSession and the dataset directory and returns a DataFrame. Jobs that write
data create a new store in the shared directory and read their result back from it. If a result can
be expressed in SQL, a ``_SQL`` constant next to the job holds the equivalent DuckDB query, and the
tests compare the two.

Terminology used by all jobs:

* A row's *key* is its customer id, transaction id and timestamp. The cleaned table uses the date
  instead of the timestamp. Key comparison is null-safe, strings match exactly and dates are UTC.
* The *surviving row* of a key is the one deduplication keeps: the row with the lowest amount, with
  ties broken by the lowest product id.
* A row is *valid* if it has a customer id, a transaction id, an amount that is neither negative
  nor NaN, and a date that is at most 730 days old.
* The *quality gate* fails a run if a surviving row has a null critical field or a negative amount.
"""
