"""SQL fragments for the DuckDB reference queries that define the built-in jobs' expected output.

Timestamps are converted to naive UTC first, so no query depends on DuckDB's time zone.
"""

FIELDS = "transaction_id, customer_id, product_id, amount, transaction_date"
KEY = "customer_id, transaction_id, transaction_date"
DAY_KEY = "customer_id, transaction_id, transaction_date::DATE"
CUTOFF = "DATE '2023-05-26'"
HAS_NULL = "(customer_id IS NULL OR transaction_id IS NULL OR amount IS NULL)"
FAILS_QUALITY_GATE = f"({HAS_NULL} OR amount < 0)"

STORED_FIELDS = """transaction_id, customer_id, product_id, amount,
    year(transaction_date)::INTEGER AS transaction_year,
    month(transaction_date)::INTEGER AS transaction_month,
    transaction_date::DATE AS transaction_date"""

STAGED_CTE = """staged AS (
    SELECT transaction_id, customer_id, product_id, amount,
        make_timestamp(epoch_us(transaction_date)) AS transaction_date, run_id
    FROM staged_transactions
)"""

RUNS_CTE = """runs AS (
    SELECT run_id, coalesce(run_date, '20250521') AS run_date, source_path,
        make_timestamp(epoch_us(started_at))::DATE AS as_of,
        make_timestamp(epoch_us(started_at))::DATE - 730 AS cutoff
    FROM load_runs
)"""

# Parses the first five elements of the `fields` list into typed columns.
TYPED_FIELDS = r"""nullif(fields[1], '') AS transaction_id,
    nullif(fields[2], '') AS customer_id,
    nullif(fields[3], '') AS product_id,
    CASE WHEN regexp_full_match(fields[4], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf')
        THEN try_cast(trim(fields[4]) AS DOUBLE)
    END AS amount,
    CASE WHEN regexp_full_match(fields[5],
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(regexp_replace(fields[5], '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(
                try_cast(ltrim(regexp_extract(fields[5], '[+-]\d\d:\d\d$'), '+') AS INTERVAL),
                INTERVAL 0 HOUR)
    END AS transaction_date"""

# Defines `file_lines` (non-blank lines), `headers` (one row per CSV file) and `landed` (typed rows).
LANDED_CTES = rf"""csv_files AS (
    SELECT file_id, run_id, file_name,
        string_split(regexp_replace(content, '^\x{{FEFF}}', ''), chr(10)) AS parts
    FROM landing_files WHERE ends_with(file_name, '.csv')
), file_lines AS (
    SELECT file_id, run_id, line,
        row_number() OVER (PARTITION BY file_id ORDER BY line_number) = 1 AS is_header,
        list_transform(
            regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
            lambda field: regexp_replace(field, '^"(.*)"$', '\1')
        ) AS fields
    FROM (
        SELECT file_id, run_id, regexp_replace(unnest(parts), '\r$', '') AS line,
            generate_subscripts(parts, 1) AS line_number
        FROM csv_files
    )
    WHERE trim(line, ' ') <> ''
), headers AS (
    SELECT f.file_id, f.run_id, f.file_name, coalesce(l.fields, []) AS header_names,
        ['transaction_id', 'customer_id', 'product_id', 'amount', 'transaction_date'] AS required,
        header_names[1:5] = required AS accepted
    FROM csv_files f LEFT JOIN file_lines l ON l.file_id = f.file_id AND l.is_header
), landed AS (
    SELECT file_id, l.run_id, accepted, line, fields, {TYPED_FIELDS}
    FROM file_lines l JOIN headers USING (file_id) WHERE NOT is_header
)"""


def is_valid(cutoff: str = CUTOFF) -> str:
    """Build a predicate that is true when a row passes all quality rules."""
    return (
        f"coalesce(NOT {HAS_NULL} AND amount >= 0 AND NOT isnan(amount)"
        f" AND transaction_date >= {cutoff}, false)"
    )


def is_stored(alias: str, table: str = "cleaned_history") -> str:
    """Build a predicate that is true when the day key of the ``alias`` row exists in ``table``."""
    return f"""EXISTS (
        SELECT 1 FROM {table} h
        WHERE h.customer_id IS NOT DISTINCT FROM {alias}.customer_id
            AND h.transaction_id IS NOT DISTINCT FROM {alias}.transaction_id
            AND h.transaction_date::DATE IS NOT DISTINCT FROM {alias}.transaction_date::DATE
    )"""


def kept(source: str, key: str = KEY) -> str:
    """Build a query that deduplicates by ``key``; ``source`` may end in a WHERE clause."""
    return f"""SELECT * FROM {source}
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY amount NULLS LAST, product_id NULLS LAST) = 1"""


def deduplicate_by_run(source: str) -> str:
    """Build a query that deduplicates by key within each run."""
    return kept(source, f"run_id, {KEY}")


def first_per_day_key(source: str, order: str = "transaction_date") -> str:
    """Build a query for the first row per day key; ``source`` may end in a WHERE clause."""
    return f"""SELECT * FROM {source}
    QUALIFY row_number() OVER (PARTITION BY {DAY_KEY} ORDER BY {order}) = 1"""


def select_new_rows(source: str, order: str = "transaction_date") -> str:
    """Build a query for the rows that merging ``source`` inserts, in the cleaned table's schema."""
    return f"""SELECT {STORED_FIELDS} FROM ({first_per_day_key(source, order)}) candidate
    WHERE NOT {is_stored("candidate")}"""


def select_merged_rows(source: str, order: str = "transaction_date") -> str:
    """Build a query for the cleaned table after merging ``source`` into the history."""
    return f"SELECT * FROM cleaned_history UNION ALL BY NAME {select_new_rows(source, order)}"


# Defines `staged`, `kept` (deduplicated) and `added` (inserted) for loading all rows as one batch.
BATCH_LOAD_CTES = f"""{STAGED_CTE},
kept AS ({kept("staged")}),
added AS ({select_new_rows(f"kept WHERE {is_valid()}")})"""
