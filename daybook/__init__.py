"""Daybook turns landed CSV files into a clean, date-partitioned Parquet table on Spark."""

from daybook.feed import TRANSACTIONS, Feed
from daybook.functions.rules import Rules
from daybook.operators.audit import Run, RunConflictError
from daybook.operators.columns import MissingColumnsError
from daybook.plans.load import Policy, RunStoppedError, load
from daybook.plans.runs import run_backlog, run_landing
from daybook.plans.withdraw import withdraw
from daybook.session import session_builder
from daybook.sources.store import Store
from daybook.streaming.landing import Watch, start_loading

__all__ = [
    "TRANSACTIONS",
    "Feed",
    "MissingColumnsError",
    "Policy",
    "Rules",
    "Run",
    "RunConflictError",
    "RunStoppedError",
    "Store",
    "Watch",
    "load",
    "run_backlog",
    "run_landing",
    "session_builder",
    "start_loading",
    "withdraw",
]
