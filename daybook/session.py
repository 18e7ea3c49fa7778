"""SparkSession setup and helpers for materializing intermediate tables in shared storage."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from daybook.sources import storage

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Configuration for sessions created by Daybook. These settings do not affect results.
STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_MIN_LISTING_TASKS = 8

# Writes a DataFrame to the shared directory and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def session_builder(app_name: str = "daybook") -> SparkSession.Builder:
    """Return a session builder with the recommended configuration. The caller sets the master."""
    return SparkSession.builder.appName(app_name).config(map=STARTUP_CONF)


def tune_session(spark: SparkSession) -> None:
    """Tune a session for many small files and skewed keys, preserving any explicit settings."""
    listing_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    defaults = {
        # The default open cost of 4 MB limits a task to 32 small files of late-arriving rows.
        "spark.sql.files.openCostInBytes": "512k",
        # By default, listing starts one task per day partition or per file in a micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks,
        # IDs and dates compress so well that even 1 MB of shuffle data is substantial work.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the session's default filesystem, unless that filesystem is local.

    Tasks that move files do not use the Hadoop configuration, so they need fully qualified URIs.
    """
    path = path.rstrip("/")
    if urlsplit(path).scheme:
        return path
    if not path.startswith("/"):
        raise ValueError(f"expected an absolute path or a URI, got {path!r}")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    return path if default_fs.startswith("file:") else default_fs.rstrip("/") + path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to the shared directory.

    The copy survives executor loss and gives Spark accurate size statistics for join planning.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted on exit."""
    with storage.temporary_folder(_get_shared_dir(spark)) as temp_dir:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{temp_dir}/table-{uuid.uuid4().hex}"
        )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary table that is deleted on exit."""
    with temporary_tables(rows.sparkSession) as materializer:
        yield materializer(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], object]) -> Iterator[Future]:
    """Run ``step`` in a background thread so that a small job does not leave the cluster idle.

    Waits for ``step`` on exit, and raises if either it or the ``with`` body fails.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield future
        future.result()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or ""
    if not shared_dir.startswith("/") and not urlsplit(shared_dir).scheme:
        # Spark resolves a relative checkpoint directory at startup.
        shared_dir = spark.sparkContext.getCheckpointDir() or shared_dir
    if shared_dir:
        return qualify_path(spark, shared_dir)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback shared directory for local mode, which lasts until the process exits."""
    return tempfile.TemporaryDirectory(prefix="daybook-", ignore_cleanup_errors=True)
