"""Feed configuration: schema, key and validation settings."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

RUN_ID = "run_id"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert an ordered name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Feed:
    """Schema and validation settings for one record type.

    Attributes:
        columns: Column names and SQL types, in source file order.
        key: The columns that identify a record. Must include ``time``.
        critical: The columns that must not be null.
        amount: The monetary amount column, which must not be negative.
        time: The event timestamp column.
        folders: Names of the year, month and day partition columns of the cleaned table.
        max_age_days: Records older than this many days are stale.
    """

    columns: Mapping[str, str]
    key: tuple[str, ...]
    critical: tuple[str, ...]
    amount: str
    time: str
    folders: tuple[str, str, str]
    max_age_days: int = 730

    def __post_init__(self) -> None:
        unknown = {*self.key, *self.critical, self.amount, self.time} - set(
            self.columns
        )
        if unknown:
            raise ValueError(
                f"settings name undeclared columns: {', '.join(sorted(unknown))}"
            )
        if self.time not in self.key:
            raise ValueError(f"the key must include the time column {self.time}")
        if self.amount in self.key:
            raise ValueError(
                f"the key must not include the amount column {self.amount}"
            )
        for name, dtype in ((self.amount, "double"), (self.time, "timestamp")):
            if self.columns[name] != dtype:
                raise ValueError(f"column {name} must be declared as {dtype}")

    @classmethod
    def from_json(cls, text: str) -> "Feed":
        """Parse settings from a JSON object whose keys match the attribute names."""
        settings = json.loads(text)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
        )

    @property
    def ids(self) -> tuple[str, ...]:
        """The key columns, excluding the timestamp."""
        return tuple(name for name in self.key if name != self.time)

    @property
    def day(self) -> str:
        """The date partition column of the cleaned table."""
        return self.folders[-1]

    @property
    def day_key(self) -> tuple[str, ...]:
        """The key of the cleaned table, which uses the date instead of the timestamp."""
        return (*self.ids, self.day)

    @property
    def payload(self) -> tuple[str, ...]:
        """The non-key columns in the order used to rank duplicates, starting with the amount."""
        other_columns = (
            name for name in self.columns if name not in (*self.key, self.amount)
        )
        return (self.amount, *other_columns)

    @property
    def staged_columns(self) -> dict[str, str]:
        """The staging schema: the feed's columns plus the id of the run that ingested the row."""
        return {**self.columns, RUN_ID: "bigint"}

    @property
    def stored_columns(self) -> dict[str, str]:
        """The schema of the cleaned table, ending with its three partition columns."""
        data_columns = {
            name: dtype for name, dtype in self.columns.items() if name != self.time
        }
        return data_columns | dict(
            zip(self.folders, ("int", "int", "date"), strict=True)
        )


TRANSACTIONS = Feed(
    columns={
        "transaction_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "amount": "double",
        "transaction_date": "timestamp",
    },
    key=("customer_id", "transaction_id", "transaction_date"),
    critical=("customer_id", "transaction_id", "amount"),
    amount="amount",
    time="transaction_date",
    folders=("transaction_year", "transaction_month", "transaction_date"),
)
