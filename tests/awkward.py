"""An edge-case test dataset. All rows and corrupt files are synthetic.

Values are sampled from small pools to produce every kind of key collision.
"""

import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    HEADER,
    UTC_TIMESTAMP,
    STAGED_SCHEMA,
    make_arrow_table,
    at,
    make_transaction,
)

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
TRANSACTIONS = [
    None,
    "",
    " ",
    "T1",
    "t1",
    "T1 ",
    *(f"T{n}" for n in range(2, 20)),
    "Ｔ1",
    "𝛂1",
]
CUSTOMERS = [None, "", "C1", "C2", "T1"]
PRODUCTS = [None, "", " ", "P1", "P1", "P1", "p1", "Ｐ1", "𝛂", "P2, with a comma"]
AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -1.5,
    5.0,
    5.0,
    5.5,
    7.25,
    900.0,
]
TIMES = [
    None,
    "1969-12-31 23:59:59.5",
    "2023-05-25 23:59:59.999999",
    "2023-05-26 00:00",
    "2025-04-30 23:30",
    "2025-05-20 00:00",
    "2025-05-20 10:00",
    "2025-05-20 10:00:00.000001",
    "2099-12-31 12:00",
]

MALFORMED_LINES = [
    HEADER,
    "END OF BLOCK",
    ",,,,",
    '"","","","",""',
    "#T30,C1,P1,1,2025-05-20",
    " T31 , C1, P1 , 1.5e2 ,2025-05-20T23:30:00-02:30",
    "T32,C1,P1,+.5,2025-05-21T01:00:00.123456+05:30",
    "T33,C1,P1,Inf,2025-05-20T10:00:00Z",
    "T34,C1,P1,-Inf,2025-05-20 10:00:00.5",
    "T35,C1,P1,NaN,2025-02-30 10:00:00",
    "T36,C1,P1,n/a,2025-05-20 25:00:00",
    'T37,C1,"P,1","9,50",20/05/2025',
    "T38,C1,P1,NULL,unknown",
    "T39,C1,P1,$9.5,2025-05-20 10:00:00",
    "T40,C1,P1,4",
    "T41,C1,P1,4,2025-05-20 10:00:00,",
    "T42,C1,P1,4,2025-05-20 10:00:00,web,again",
    "NULL,null, , , ",
    "",
    "   ",
]


def build_tables() -> dict[str, pa.Table]:
    """Build the dataset's five tables deterministically."""
    rng = random.Random(7)
    return {
        "load_runs": _build_runs(),
        "staged_transactions": make_arrow_table(_build_sales(rng), STAGED_SCHEMA),
        "cleaned_history": _build_history(rng),
        "landing_files": _build_deliveries(rng),
        "events": _build_events(rng),
    }


def write_dataset(folder: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _build_runs() -> pa.Table:
    """Build the ``load_runs`` table.

    Run 4 is clean, run 5 has only stale rows and run 6 is empty. Run 9 has rows and files but no
    entry in this table.
    """
    rows = [
        (1, at("2025-05-24 23:59:59"), None, "/in"),
        (2, at("2025-05-25 00:00"), "", "/in"),
        (3, at("2025-05-26 13:00"), "19990101", "/other"),
        (4, at("2025-05-25 08:00"), "someday", "/in"),
        (5, at("2025-05-25 09:00"), None, "/in"),
        (6, at("2025-05-25 10:00"), None, "/in"),
    ]
    string = pa.string()
    columns = {
        "run_id": pa.int64(),
        "started_at": UTC_TIMESTAMP,
        "run_date": string,
        "source_path": string,
    }
    return make_arrow_table(rows, pa.schema(columns))


def _random_sale(rng: random.Random, run_id: int) -> tuple:
    pools = (TRANSACTIONS, CUSTOMERS, PRODUCTS, AMOUNTS, TIMES)
    return make_transaction(*(rng.choice(pool) for pool in pools), run_id)


def _build_sales(rng: random.Random) -> list[tuple]:
    dirty = [_random_sale(rng, rng.choice([1, 2, 3, 9])) for _ in range(1200)]
    clean = [
        make_transaction(f"T{n}", amount=math.nan, time=time, run=4)
        for n, time in enumerate(TIMES)
    ]
    stale = make_transaction("T50", time="2020-01-01", run=5)
    return [
        *dirty,
        *dirty[:40],
        *[make_transaction(run=2)] * 30,
        *clean,
        make_transaction("T51", run=4),
        stale,
    ]


def _build_history(rng: random.Random) -> pa.Table:
    """Build ``cleaned_history``. Some rows have a null year, so their day spans two partitions."""
    rows = {}
    for _ in range(400):
        transaction, customer, product, amount, time, _ = _random_sale(rng, 0)
        if None not in (transaction, customer, amount):
            day = time and time.date()
            year = day.year if day and rng.random() < 0.8 else None
            payload = (product, 5.25 if amount == 900 else amount)
            partition_values = (year, day and day.month, day)
            rows[transaction, customer, day] = (
                transaction,
                customer,
                *payload,
                *partition_values,
            )
    partition_types = (pa.int32(), pa.int32(), pa.date32())
    partition_columns = ("transaction_year", "transaction_month", "transaction_date")
    fields = [
        *list(STAGED_SCHEMA)[:4],
        *zip(partition_columns, partition_types, strict=True),
    ]
    unmatched_row = ("T1", "C1", "P1", 5.0, 2024, 2, date(2024, 2, 29))
    return make_arrow_table([*rows.values(), unmatched_row], pa.schema(fields))


def _random_csv_line(rng: random.Random) -> str:
    *ids, amount, time, _ = _random_sale(rng, 0)
    id_fields = [
        '"' + text + '"' if "," in text else text
        for text in (text or "" for text in ids)
    ]
    amount_field = (
        ""
        if amount is None
        else repr(amount).replace("nan", "NaN").replace("inf", "Inf")
    )
    return ",".join([*id_fields, amount_field, str(time or "")])


def _build_deliveries(rng: random.Random) -> pa.Table:
    def random_body(count: int, newline: str = "\n") -> str:
        return "".join(newline + _random_csv_line(rng) for _ in range(count))

    duplicate_csv = HEADER + random_body(150)
    reordered = 'transaction_date,"note, free",transaction_id,amount,product_id,customer_id,amount'
    quoted = ",".join(f'"{name}"' for name in HEADER.split(","))
    clean_csv = f"{HEADER}\nT60,C1,P1,NaN,\nT61,C1,,0,1999-01-01\nT1,C1,P1,2,2025-05-20"
    files = [
        (1, "a.csv", duplicate_csv),
        (2, "a.csv", duplicate_csv),
        (2, "a_resend.csv", duplicate_csv),
        (3, "a.csv", HEADER + random_body(150, "\r\n") + "\r\n"),
        (1, "damaged.csv", "\r\n".join([HEADER, *MALFORMED_LINES])),
        (2, "mark and blanks.csv", f"﻿\r\n  \n{HEADER},channel" + random_body(50)),
        (2, "_quoted: 50% ü+*.csv", quoted + random_body(50)),
        (3, "../outside/.hidden.csv", HEADER + random_body(50)),
        (1, "empty.csv", ""),
        (2, "empty.csv", ""),
        (2, "also_empty.csv", ""),
        (3, "blank.csv", "\n  \r\n"),
        (3, "one_line.csv", "T1,C1,P1,5,2025-05-20"),
        (3, "upper.csv", "﻿" + HEADER.upper() + random_body(5)),
        (3, "padded.csv", HEADER.replace(",amount", ", amount") + random_body(5)),
        (3, "short.csv", "transaction_id,customer_id,amount\nT1,C1,5\nT1,C1,5\n\n"),
        (
            3,
            "semicolons.csv",
            (HEADER + random_body(5)).replace(",", ";").replace('"', ""),
        ),
        (
            3,
            "reordered.csv",
            f'{reordered}\n2025-05-20,"a,b",T1,5,"P,1",C1,6\n{reordered}\n,\nx',
        ),
        (
            1,
            "swapped.csv",
            "customer_id,transaction_id" + HEADER[26:] + random_body(20, "\r\n"),
        ),
        (4, "spotless.csv", clean_csv),
        (4, "header_only.csv", HEADER),
        (5, "later.csv", f"{HEADER}\nT61,C1,P9,3,1999-01-01"),
        (9, "unlisted.csv", f"{HEADER}\nT70,C1,P1,1,2025-05-20"),
        (4, "notes.txt", duplicate_csv),
        (4, "b.CSV", duplicate_csv),
        (4, "b.csv.tmp", duplicate_csv),
    ]
    base_time = at("2025-05-20 12:00")
    rows = [
        (100 - index, run_id, name, base_time - timedelta(minutes=index % 3), content)
        for index, (run_id, name, content) in enumerate(files)
    ]
    columns = {
        "file_id": pa.int64(),
        "run_id": pa.int64(),
        "file_name": pa.string(),
        "arrived_at": UTC_TIMESTAMP,
        "content": pa.string(),
    }
    return make_arrow_table(rows, pa.schema(columns))


def _build_events(rng: random.Random) -> pa.Table:
    times = [
        None,
        *map(at, ["2024-01-16 23:59:59", "2024-01-17 00:00", "2024-01-17 23:59:59"]),
    ]
    pools = {
        ("event_id", pa.int64()): [None, *range(25)],
        ("ts", pa.timestamp("us")): times,
        ("user_id", pa.int64()): [None, 1, 2],
        ("event_type", pa.string()): [None, "view", "click"],
        ("value", pa.float64()): AMOUNTS,
        ("props", pa.string()): [None, "{}"],
    }
    rows = [[rng.choice(pool) for pool in pools.values()] for _ in range(300)]
    return make_arrow_table(rows, pa.schema(list(pools)))
