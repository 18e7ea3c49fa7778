"""Test the CSV reader against a pure-Python reference parser.

All input files, including their malformed lines, are synthetic.
"""

import random
import re
from datetime import UTC, datetime

import pytest

from daybook import TRANSACTIONS, Policy, Run, RunStoppedError, run_landing
from daybook.plans.ingest import get_processed_stage, stage_landing
from daybook.sources import landing
from tests.support import (
    AS_OF,
    HEADER,
    assert_same_rows,
    write_landing_file,
    collect_rows,
)

FIELD_PATTERN = re.compile(r'(?:"([^"]*)"|([^,]*)),')
NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf")
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
)

IDS = [
    "",
    " ",
    "T0000001",
    "c01 ",
    " P7",
    "Ünï-𝛂",
    "#1",
    "NULL",
    "a;b",
    "it's",
    "\u2028",
    "a\tb",
]
DECIMALS = ["0", "-0", "12.50", " 7 ", "+.5", "3.", "1E3", "2e-400", "1e400"]
AMOUNTS = ["", *DECIMALS, "NaN", "Inf", "-Inf"]
UNPARSEABLE_VALUES = [
    " ",
    "n/a",
    "NULL",
    "$9.5",
    "9,50",
    "1 000",
    "--1",
    "1e",
    "20/05/2025",
    "12.5%",
]
VALID_DATES = ["2025-05-20", "2024-02-29", "1970-01-01", "2099-12-31"]
DATES = [*VALID_DATES, "2025-02-29", "2025-02-30", "2025-13-01"]
TIMES_OF_DAY = [
    "00:00:00",
    "23:59:59",
    "24:00:00",
    "25:00:00",
    "10:60:00",
    "10:00:60",
    "10:00:61",
]
FRACTIONAL_SECONDS = ["", "", ".5", ".123", ".000001", ".123456789"]
TIMEZONE_OFFSETS = ["", "", "Z", "+00:00", "+14:00", "-09:30", " PST"]
EDGE_CASE_LINES = [
    *("\t", "\x1a", "\0", "T1,C\r1,P1,5,2025-05-20"),
    *(
        f"T1,C1,P1,5,{timestamp}"
        for timestamp in ("10:30:00", "250520", "2025-05-20 10:00:00 PST")
    ),
]


def split_csv_line(line: str) -> list[str]:
    return [
        quoted or unquoted for quoted, unquoted in FIELD_PATTERN.findall(line + ",")
    ]


def parse_timestamp(text: str) -> datetime | None:
    try:
        parsed = (
            datetime.fromisoformat(text) if TIMESTAMP_PATTERN.fullmatch(text) else None
        )
    except ValueError:
        return None
    return (
        parsed.astimezone(UTC).replace(tzinfo=None)
        if parsed and parsed.tzinfo
        else parsed
    )


def typed(line: str) -> tuple:
    *ids, raw_amount, raw_timestamp = (split_csv_line(line) + [""] * 5)[:5]
    amount = float(raw_amount) if NUMBER_PATTERN.fullmatch(raw_amount) else None
    return *(text or None for text in ids), amount, parse_timestamp(raw_timestamp)


def is_malformed(line: str) -> bool:
    fields = split_csv_line(line)
    pairs = zip(fields, typed(line), strict=False)
    return len(fields) != 5 or any(text and value is None for text, value in pairs)


def generate_random_line(rng: random.Random) -> str:
    time_suffix = rng.choice(" T") + "".join(
        map(rng.choice, (TIMES_OF_DAY, FRACTIONAL_SECONDS, TIMEZONE_OFFSETS))
    )
    timestamps = [rng.choice(DATES) + time_suffix] * 5 + [
        rng.choice(DATES),
        rng.choice(UNPARSEABLE_VALUES),
        "",
    ]
    fields = [
        *rng.choices(IDS, k=3),
        rng.choice(AMOUNTS * 2 + UNPARSEABLE_VALUES),
        rng.choice(timestamps),
    ]
    fields = (fields + rng.choices(IDS, k=2))[: rng.choice([1, 3, 4, *[5] * 10, 6, 7])]
    return ",".join(
        f'"{text}"' if "," in text or rng.random() < 0.1 else text for text in fields
    )


@pytest.fixture
def data_lines(store) -> list[str]:
    """Write landing files with random, edge-case and very long lines; return the data lines."""
    rng = random.Random(11)
    files = [[generate_random_line(rng) for _ in range(1500)] for _ in range(8)]
    files.append([f"T1,C1,{'p' * size},n/a,  " for size in (10**5, 10**6, 2 * 10**6)])
    files.append(EDGE_CASE_LINES)
    for index, lines in enumerate(files):
        prefix, suffix = rng.choice(["", "\ufeff", "\ufeff \n"]), rng.choice(["", "\r"])
        write_landing_file(
            store,
            f"{index}.csv",
            *(line + suffix for line in [prefix + HEADER, *lines]),
            "",
        )
    return [line for lines in files for line in lines if line.strip(" ")]


def test_staged_rows_match_reference_parser(store, data_lines):
    stage_landing(store, run_id=1)
    staged_df = get_processed_stage(store).read().select(*TRANSACTIONS.columns)
    assert_same_rows(collect_rows(staged_df), map(typed, data_lines))


def test_malformed_lines_are_reported_verbatim(store, data_lines):
    files = landing.list_csv_files(store.spark, store.landing)
    malformed_df = landing.read_malformed_lines(files, TRANSACTIONS)
    expected = [(line, *typed(line)) for line in data_lines if is_malformed(line)]
    assert_same_rows(
        collect_rows(malformed_df.select("line", *TRANSACTIONS.columns)), expected
    )


@pytest.mark.parametrize("line", ["\t", "\x1a"])
def test_control_character_line_counts_as_row_and_fails_strict_run(store, line):
    write_landing_file(store, "a.csv", HEADER, "T1,C1,P1,5,2025-05-20", line)
    with pytest.raises(RunStoppedError):
        run_landing(store, Run(1, AS_OF), Policy.STRICT)
    assert not store.cleaned.exists()
