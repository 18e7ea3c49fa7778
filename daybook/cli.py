"""Command-line interface. Each command prints its report as one JSON object."""

import argparse
import contextlib
import functools
import json
import logging
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from daybook.feed import TRANSACTIONS, Feed
from daybook.functions.days import today
from daybook.functions.rules import Rules
from daybook.operators.audit import (
    DEFAULT_RUN_DATE,
    FAILED,
    STATUS,
    SUCCESS,
    Run,
    RunConflictError,
)
from daybook.operators.columns import MissingColumnsError, conform_to_schema
from daybook.plans import ingest, runs, upkeep
from daybook.plans.load import (
    Policy,
    RunStoppedError,
    check_runs,
    load,
    recover_failed_runs,
)
from daybook.plans.merge import upsert
from daybook.plans.reports import REPORTS
from daybook.plans.withdraw import withdraw
from daybook.queries.catalog import JOBS
from daybook.session import session_builder
from daybook.sources.store import Store
from daybook.streaming.landing import Watch, start_loading

log = logging.getLogger(__name__)

_Report = dict[str, object]
_Command = Callable[[Store, argparse.Namespace], _Report]

_ZONES = ("landing", "archive", "invalid", "cleaned")
_PREVIEW_ROWS = 5


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if the run failed a check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        report = args.command(session_builder().getOrCreate(), args)
    except (MissingColumnsError, RunConflictError) as error:
        print(error, file=sys.stderr)
        return 1
    print(json.dumps(report, default=str))
    return int(report.get(STATUS) == FAILED)


def _run_with_store(
    command: _Command, spark: SparkSession, args: argparse.Namespace
) -> _Report:
    zones = {name: getattr(args, name) for name in _ZONES}
    return command(Store(spark, args.root, args.feed, **zones), args)


def _run(store: Store, args: argparse.Namespace) -> _Report:
    """Load the CSV files in the landing zone into the cleaned table."""
    if unfinished := [
        run_id for run_id in runs.find_unfinished_runs(store) if run_id != args.run_id
    ]:
        log.warning("runs %s broke off; the resume command finishes them", unfinished)
    run = Run(args.run_id, args.as_of or today(), args.run_date, store.landing)
    load_files = functools.partial(
        runs.run_landing, store, run, args.policy, args.max_files
    )
    return _execute_and_report(store, run, load_files)


def _resume(store: Store, args: argparse.Namespace) -> _Report:
    """Resume runs that were interrupted after claiming files, each with its original policy."""
    reports = []
    for run_id in runs.find_unfinished_runs(store):
        run = Run(run_id, args.as_of or today(), args.run_date, store.landing)
        reports.append(
            _execute_and_report(store, run, functools.partial(runs.resume, store, run))
        )
    any_failed = any(report.get(STATUS) == FAILED for report in reports)
    return {"resumed": reports, STATUS: FAILED if any_failed else SUCCESS}


def _ingest(store: Store, args: argparse.Namespace) -> _Report:
    """Stage and archive pending CSV files without loading; overwrites previously staged data."""
    if not ingest.stage_landing(store, args.run_id):
        return {"file_count": 0}
    stage = ingest.get_processed_stage(store)
    return {"staged": stage.path, **_preview(stage.read())}


def _check(store: Store, args: argparse.Namespace) -> _Report:
    """Validate a staged batch without loading it, writing the quarantine and the run log."""
    run = Run(args.run_id, args.as_of or today(), args.run_date, args.staged)
    check_runs(store, store.spark.read.parquet(args.staged), run, args.policy)
    return store.run_log.read_runs([run.run_id]).first().asDict()


def _load(store: Store, args: argparse.Namespace) -> _Report:
    """Load a batch that is already staged as Parquet."""
    run = Run(args.run_id, args.as_of or today(), args.run_date, args.staged)
    df = store.spark.read.parquet(args.staged)
    return _execute_and_report(store, run, lambda: load(store, df, run, args.policy))


def _watch(store: Store, args: argparse.Namespace) -> _Report:
    """Continuously load CSV files as they arrive in the landing zone."""
    watch = Watch(
        every=None if args.drain else timedelta(seconds=args.every),
        max_files=args.max_files,
        first_run_id=args.first_run_id,
        retries=args.retries,
        retry_delay=timedelta(seconds=args.retry_delay),
    )
    start_loading(store, watch, args.policy, args.as_of).awaitTermination()
    return {"table_rows": store.cleaned.size()}


def _upsert(store: Store, args: argparse.Namespace) -> _Report:
    """Upsert the latest valid version of each staged row into the cleaned table."""
    df = conform_to_schema(
        store.spark.read.parquet(args.staged), store.feed.staged_columns
    )
    return {
        "changed_rows": upsert(
            store.cleaned, df, Rules(store.feed, args.as_of or today())
        )
    }


def _load_blocked_runs(store: Store, args: argparse.Namespace) -> _Report:
    """Load the valid rows from ingested runs that failed a quality gate."""
    recovered = recover_failed_runs(
        store, ingest.read_staged_rows(store), args.as_of or today()
    )
    return {"loaded_rows": recovered.read().count()}


def _rollback(store: Store, args: argparse.Namespace) -> _Report:
    """Roll back a run: delete its rows from the table and load the records they had blocked."""
    return {"withdrawn_rows": withdraw(store, args.run_id)}


def _reorder_columns(store: Store, args: argparse.Namespace) -> _Report:
    """Stage rows from a run's files that were rejected only because of their column order."""
    stage = ingest.recover_reordered_rows(ingest.Batch.of_run(store, args.run_id))
    return {"staged": stage.path, **_preview(stage.read())}


def _rebuild(store: Store, args: argparse.Namespace) -> _Report:
    """Rebuild the cleaned table from the archive."""
    return {"loaded_rows": runs.rebuild_cleaned_table(store, args.as_of or today())}


def _expire(store: Store, args: argparse.Namespace) -> _Report:
    """Remove partitions older than the retention period from the cleaned table."""
    as_of = args.as_of or today()
    return {
        "expired_rows": upkeep.expire_partitions(
            store.cleaned, as_of, store.feed.max_age_days
        )
    }


def _compact(store: Store, _: argparse.Namespace) -> _Report:
    """Compact small files in the cleaned table."""
    before, after = upkeep.compact(store.cleaned).groupBy().sum().first()
    return {"files_before": before or 0, "files_after": after or 0}


def _report(store: Store, args: argparse.Namespace) -> _Report:
    """Generate a report on the store and save it as Parquet."""
    return _save_and_preview(
        REPORTS[args.name](store, args.as_of or today()), args.output
    )


def _job(spark: SparkSession, args: argparse.Namespace) -> _Report:
    """Run a built-in job on a recorded dataset and save its result as Parquet."""
    return _save_and_preview(JOBS[args.name](spark, args.recording), args.output)


def _save_and_preview(result: DataFrame, output_dir: str) -> _Report:
    result.write.parquet(output_dir)
    return _preview(result.sparkSession.read.parquet(output_dir))


def _preview(df: DataFrame) -> _Report:
    json_rows = df.limit(_PREVIEW_ROWS).toJSON().collect()
    return {"row_count": df.count(), "preview": [json.loads(row) for row in json_rows]}


def _execute_and_report(
    store: Store, run: Run, execute: Callable[[], int | None]
) -> _Report:
    with contextlib.suppress(RunStoppedError):
        if execute() is None:
            return {"file_count": 0}
    return store.run_log.read_runs([run.run_id]).first().asDict()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, command: _Command) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=functools.partial(_run_with_store, command))
        sub.add_argument(
            "root", type=_folder, help="the folder that holds all zones of the feed"
        )
        for zone in _ZONES:
            sub.add_argument(f"--{zone}", type=_folder, help=f"default: ROOT/{zone}")
        sub.add_argument(
            "--feed",
            type=_load_feed_config,
            default=TRANSACTIONS,
            help="a JSON settings file",
        )
        sub.add_argument(
            "--as-of", type=date.fromisoformat, help="default: today, in UTC"
        )
        return sub

    run_cmd = add("run", _run)
    resume_cmd = add("resume", _resume)
    run_cmd.add_argument(
        "--max-files", type=int, help="leave newer files for the next run"
    )
    _add_watch_arguments(add("watch", _watch))
    ingest_cmd = add("ingest", _ingest)
    check_cmd = add("check", _check)
    load_cmd = add("load", _load)
    for sub in (check_cmd, load_cmd, add("upsert", _upsert)):
        sub.add_argument(
            "staged", type=_folder, help="a Parquet file or folder of typed rows"
        )
    add("rescue", _load_blocked_runs)
    add("withdraw", _rollback).add_argument("run_id", type=int, help="the faulty run")
    add("reorder", _reorder_columns).add_argument(
        "run_id", type=int, help="the run that took the files"
    )
    add("rebuild", _rebuild)
    add("expire", _expire)
    add("compact", _compact)
    report_cmd = add("report", _report)
    _add_choice_argument(report_cmd, REPORTS)
    job_cmd = commands.add_parser("job", help=_job.__doc__, description=_job.__doc__)
    job_cmd.set_defaults(command=_job)
    _add_choice_argument(job_cmd, JOBS)
    job_cmd.add_argument(
        "recording", type=_folder, help="the folder of the recorded tables"
    )
    for sub in (report_cmd, job_cmd):
        sub.add_argument("output", type=_folder, help="a new folder for the result")

    default_id = int(f"{datetime.now(UTC):%Y%m%d%H%M%S}")
    for sub in (run_cmd, ingest_cmd, check_cmd, load_cmd):
        sub.add_argument(
            "--run-id", type=int, default=default_id, help="repeat one to retry its run"
        )
    for sub in (run_cmd, check_cmd, load_cmd):
        sub.add_argument("--policy", type=Policy, choices=Policy, default=Policy.FILTER)
    for sub in (run_cmd, resume_cmd, check_cmd, load_cmd):
        sub.add_argument(
            "--run-date", default=DEFAULT_RUN_DATE, help="a label for the run log"
        )
    return parser


def _add_watch_arguments(parser: argparse.ArgumentParser) -> None:
    interval = Watch.every.total_seconds()
    retry_delay = Watch.retry_delay.total_seconds()
    parser.add_argument(
        "--policy", type=Policy, choices=Policy, default=Policy.RULES_FIRST
    )
    parser.add_argument(
        "--every", type=float, default=interval, help="seconds between runs"
    )
    parser.add_argument(
        "--drain", action="store_true", help="end once no file is waiting"
    )
    parser.add_argument("--max-files", type=int, help="how many files a run takes")
    parser.add_argument("--first-run-id", type=int, default=Watch.first_run_id)
    parser.add_argument("--retries", type=int, default=Watch.retries)
    parser.add_argument(
        "--retry-delay", type=float, default=retry_delay, help="seconds"
    )


def _add_choice_argument(
    parser: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    """Add the argument ``name``, and list the choices with the first lines of their docstrings."""
    parser.add_argument(
        "name", choices=choices, metavar="NAME", help="one of those listed below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"{name}\n    {func.__doc__.splitlines()[0]}" for name, func in choices.items()
    )
    parser.epilog = "\n".join(summaries)


def _folder(text: str) -> str:
    return text if urlsplit(text).scheme else os.path.abspath(text)


def _load_feed_config(path: str) -> Feed:
    try:
        return Feed.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
