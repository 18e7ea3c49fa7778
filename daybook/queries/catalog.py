"""Registry of predefined jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.queries import (
    duplicates,
    history,
    landing,
    merges,
    profiles,
    quality,
    reconciliation,
    runs,
    streams,
)

MODULES = (
    landing,
    duplicates,
    quality,
    profiles,
    merges,
    reconciliation,
    history,
    runs,
    streams,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getfullargspec(member).args == ["spark", "sf_dir"]
}
