"""Ingest CSV files from the landing folder into a typed staging table, exactly once per file."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    isnotnull,
    isnull,
    lit,
    transform,
    try_element_at,
    when,
)

from daybook.feed import RUN_ID
from daybook.functions.lines import parse_header, split_raw_fields
from daybook.operators.audit import RunConflictError
from daybook.operators.columns import ACCEPTED, HEADER, MISSING_COLUMNS
from daybook.operators.joins import lookup_join
from daybook.session import cached, meanwhile
from daybook.sources import landing, storage
from daybook.sources.archive import archive_files
from daybook.sources.files import (
    BYTE_COUNT,
    FILE_NAME,
    LINE,
    MODIFIED_AT,
    PATH,
    join_path,
    move_files,
    read_lines,
    repartition_files,
)
from daybook.sources.store import Store
from daybook.sources.tables import Stage, read_parquet

log = logging.getLogger(__name__)

MANIFEST_COLUMNS = {
    RUN_ID: "bigint",
    FILE_NAME: "string",
    PATH: "string",
    BYTE_COUNT: "bigint",
    HEADER: "string",
    MISSING_COLUMNS: "string",
    ACCEPTED: "boolean",
    "owner": "string",
    "policy": "string",
}

_PROCESSED = "processed"
_RUN_PREFIX = "run-"


class IngestOptions(NamedTuple):
    """The owner and load policy of a batch. The policy is None if the batch is only staged."""

    owner: str = "job"
    policy: str | None = None


@dataclass(frozen=True)
class Batch:
    """The persisted state of a named group of files that are ingested together.

    Rows are staged in a per-batch folder. If ``shared_stage`` is set, they overwrite that
    staging table instead.
    """

    store: Store
    name: str
    terms: IngestOptions = IngestOptions()
    shared_stage: str | None = None

    @classmethod
    def of_run(
        cls, store: Store, run_id: int, options: IngestOptions = IngestOptions()
    ) -> "Batch":
        """Return the batch for a standalone run."""
        return cls(store, f"{_RUN_PREFIX}{run_id}", options)

    @property
    def manifest(self) -> Stage:
        """One row per file, with its header validation result and the batch's ingest options."""
        return self.store.stage(f"batches/{self.name}/manifest", MANIFEST_COLUMNS)

    @property
    def stage(self) -> Stage:
        """The staging table of typed rows, each tagged with its run ID and source file name."""
        name = self.shared_stage or f"batches/{self.name}/rows"
        return self.store.stage(name, _row_columns(self.store))

    @property
    def staged_mark(self) -> str:
        """The marker file indicating that staging is complete and the files can be archived."""
        return f"{self.store.batches}/{self.name}/staged"

    @property
    def holding(self) -> str:
        """The folder that isolates claimed files from upstream writers until they are archived."""
        return f"{self.store.batches}/{self.name}/files"

    def recorded_terms(self) -> IngestOptions | None:
        """Return the ingest options recorded in the manifest, or None if there is no manifest."""
        if not self.manifest.exists():
            return None
        return IngestOptions(
            *self.manifest.read().select(*IngestOptions._fields).first()
        )


def read_staged_rows(store: Store) -> DataFrame:
    """Read the staged rows of all ingested batches."""
    paths = [batch.stage.path for batch in _batches(store) if batch.stage.exists()]
    return read_parquet(store.spark, paths, _row_columns(store))


def read_manifests(store: Store) -> DataFrame:
    """Read the manifests of all batches into one DataFrame."""
    paths = [
        batch.manifest.path for batch in _batches(store) if batch.manifest.exists()
    ]
    return read_parquet(store.spark, paths, MANIFEST_COLUMNS)


def get_started_run_ids(store: Store) -> set[int]:
    """Return the IDs of runs that have claimed files, whether or not they loaded them."""
    names = storage.list_subfolders(store.batches)
    return {
        int(n.removeprefix(_RUN_PREFIX)) for n in names if n.startswith(_RUN_PREFIX)
    }


def get_processed_stage(store: Store) -> Stage:
    """Return the staging table with the rows last ingested by ``stage_landing``."""
    return store.stage(_PROCESSED, _row_columns(store))


def list_pending_files(
    store: Store, run_id: int, max_files: int | None = None
) -> DataFrame:
    """List the landing folder's CSV files, or the oldest ``max_files``, tagged with ``run_id``."""
    files_df = landing.list_csv_files(store.spark, store.landing)
    if max_files:
        files_df = files_df.orderBy(MODIFIED_AT, FILE_NAME).limit(max_files)
    return files_df.withColumn(RUN_ID, lit(run_id).cast("bigint"))


def ingest(
    batch: Batch, pending_files_df: DataFrame, check_headers: bool = True
) -> bool:
    """Stage the rows of the pending files as Parquet and archive the files.

    The files are first recorded in a manifest and moved out of the landing folder. Files that
    arrive in the meantime are left for the next batch. Retrying an interrupted ingest under the
    same batch name resumes from its manifest. Unreadable files are moved to the invalid zone and
    count as rejected.

    Args:
        batch: The batch that stores the manifest and the staged rows.
        pending_files_df: The files to ingest, each with its run ID.
        check_headers: If True, files with an invalid header go to the invalid zone as raw text.
            Otherwise they are read by column position like all other files.

    Returns:
        False if there were no files to ingest, in which case nothing is written.

    Raises:
        RunConflictError: The batch was started with different ingest options.
    """
    store = batch.store
    landing.csv_schema(store.feed.columns)
    if (recorded_options := batch.recorded_terms()) is None:
        with cached(pending_files_df) as files_df:
            if files_df.isEmpty():
                return False
            option_cols = {
                name: lit(v).cast("string") for name, v in batch.terms._asdict().items()
            }
            batch.manifest.replace(
                landing.inspect_headers(files_df, store.feed).withColumns(option_cols)
            )
    elif recorded_options != batch.terms:
        raise RunConflictError(
            f"{batch.name} was started with {recorded_options}, not {batch.terms}"
        )

    manifest_df = batch.manifest.read()
    claimed_df = manifest_df.filter(isnotnull(HEADER)).withColumn(
        PATH, _run_file_path(batch.holding)
    )
    if not storage.exists(batch.staged_mark):
        unreadable_path = when(isnull(HEADER), _run_file_path(store.unreadable))
        target_path = unreadable_path.otherwise(_run_file_path(batch.holding))
        move_files(repartition_files(manifest_df, FILE_NAME), col(PATH), target_path)
        _stage_batch(batch, claimed_df, col(ACCEPTED) if check_headers else lit(True))
        storage.publish(batch.staged_mark)
    archive_files(claimed_df, store.archive, store.retired)
    return True


def stage_landing(store: Store, run_id: int, check_headers: bool = True) -> bool:
    """Ingest the landing folder as a standalone step, overwriting the previously staged batch."""
    batch = Batch(store, f"step-{run_id}", shared_stage=_PROCESSED)
    return ingest(batch, list_pending_files(store, run_id), check_headers)


def _stage_batch(batch: Batch, claimed_df: DataFrame, is_accepted: Column) -> None:
    store = batch.store
    rejected_df = claimed_df.filter(~is_accepted)

    def quarantine_rejected_files() -> None:
        if not rejected_df.isEmpty():
            lines_df = read_lines(rejected_df, [RUN_ID, FILE_NAME])
            store.rejected_files.replace(lines_df, claimed_df.select(RUN_ID).distinct())

    with meanwhile(store.spark, quarantine_rejected_files):
        row_count = batch.stage.replace(
            landing.read_rows(claimed_df.filter(is_accepted), store.feed)
        )
    log.info("staged %d rows in %s", row_count, batch.stage.path)


def _run_file_path(folder: str) -> Column:
    return join_path(folder, landing.run_folder(), col(FILE_NAME))


def recover_reordered_rows(batch: Batch) -> Stage:
    """Stage the rows of a batch's rejected files that have all columns but in a different order.

    Each line is reordered to match the schema using its own file's header and then cast as usual,
    so a single pass handles any number of different column orders.
    """
    store, feed = batch.store, batch.store.feed
    file_key = [RUN_ID, FILE_NAME]
    header_names = parse_header(col(HEADER))
    positions = array(
        *(array_position(header_names, name).cast("int") for name in feed.columns)
    )
    headers_df = (
        batch.manifest.read()
        .filter(~col(ACCEPTED) & (col(MISSING_COLUMNS) == ""))
        .select(*file_key, HEADER, positions.alias("positions"))
    )
    lines_df = lookup_join(store.rejected_files.read(), headers_df, file_key).select(
        *headers_df.columns, LINE
    )

    # Drop only one header line per file, because a header repeated within the file counts as data.
    matches_header = col(LINE) == col(HEADER)
    repeated_headers_df = lines_df.filter(matches_header).exceptAll(
        headers_df.withColumn(LINE, col(HEADER))
    )
    data_lines_df = lines_df.filter(~matches_header).unionByName(repeated_headers_df)

    fields_df = data_lines_df.withColumn("fields", split_raw_fields(col(LINE)))
    ordered_fields = transform(
        "positions", lambda position: try_element_at("fields", position)
    )
    typed_df = fields_df.withColumn(landing.FIELDS, ordered_fields).select(
        *landing.typed_fields(feed), *file_key
    )
    recovered_stage = store.stage(
        f"batches/{batch.name}/recovered", batch.stage.columns
    )
    recovered_stage.replace(typed_df)
    return recovered_stage


def _batches(store: Store) -> list[Batch]:
    return [Batch(store, name) for name in storage.list_subfolders(store.batches)]


def _row_columns(store: Store) -> dict[str, str]:
    return {**store.feed.staged_columns, FILE_NAME: "string"}
