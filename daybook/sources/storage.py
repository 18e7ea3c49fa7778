"""Operations on individual files and directories, usable on both the driver and executors.

Stored data is never deleted or overwritten. Moves are idempotent, so tasks can be retried safely
after executor loss. Directory moves are atomic on HDFS and shared POSIX mounts. Object stores do
not support renames, so their directories are moved file by file.
"""

import codecs
import hashlib
import io
import logging
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from typing import NamedTuple

from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_CHUNK_BYTES = 1 << 20
# Hadoop URI schemes mapped to their Arrow equivalents, and Arrow's object store type names.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs")

_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


class FileEntry(NamedTuple):
    """Metadata for a file in a directory listing. ``name`` is relative to that directory."""

    name: str
    size: int
    modified_at: datetime


def exists(path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.get_file_info(fs_path).type != arrow_fs.FileType.NotFound


def list_file_entries(folder: str) -> list[FileEntry]:
    """List the files directly in ``folder``, including hidden ones. Empty if it does not exist."""
    return [
        FileEntry(i.base_name, i.size, i.mtime)
        for i in _list_children(folder)
        if i.is_file
    ]


def list_subfolders(folder: str) -> list[str]:
    """Return the sorted subdirectory names of ``folder``, excluding temporary and hidden ones."""
    names = (info.base_name for info in _list_children(folder) if not info.is_file)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, fs_path = _resolve_filesystem(folder)
    fs.create_dir(fs_path)


def move(source: str, target: str) -> None:
    """Rename a file or directory, unless the source is missing or the target already exists."""
    (fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        source
    ), _resolve_filesystem(target)
    if not fs.equals(target_fs):
        raise ValueError(f"cannot move between file systems: {source} to {target}")
    file_type = fs.get_file_info(source_path).type
    if file_type == arrow_fs.FileType.Directory and fs.type_name in _OBJECT_STORES:
        for info in fs.get_file_info(
            arrow_fs.FileSelector(source_path, recursive=True)
        ):
            if info.is_file:
                relative_path = info.path.removeprefix(source_path)
                move(source + relative_path, target + relative_path)
    elif file_type != arrow_fs.FileType.NotFound and not exists(target):
        fs.create_dir(posixpath.dirname(target_path))
        fs.move(source_path, target_path)


def new_timestamped_path(parent: str) -> str:
    """Return a unique path under ``parent`` whose name starts with the current UTC timestamp."""
    return f"{parent}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def retire_path(path: str, retired_dir: str) -> None:
    """Soft-delete ``path`` by moving it into a timestamped directory under ``retired_dir``."""
    move(path, f"{new_timestamped_path(retired_dir)}/{posixpath.basename(path)}")


def replace(source: str, target: str, aside: str) -> None:
    """Move ``source`` to ``target``, backing up any old target in the new directory ``aside``."""
    # Check the target first so a concurrent attempt cannot mistake the new file for the old one.
    if exists(target) and exists(source):
        move(target, f"{aside}/{posixpath.basename(target)}")
    move(source, target)


@contextmanager
def temporary_folder(parent: str) -> Iterator[str]:
    """Create a hidden temporary directory in ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/.temporary-{uuid.uuid4().hex}"
    fs, fs_path = _resolve_filesystem(temp_dir)
    fs.create_dir(fs_path)
    try:
        yield temp_dir
    finally:
        # After a failure, tasks that are being cancelled may still write here.
        with suppress(OSError):
            fs.delete_dir(fs_path)


def temp_path_for(path: str) -> str:
    """Return a unique hidden sibling of ``path`` to write to before renaming."""
    return f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"


def publish(path: str, content: bytes = b"") -> None:
    """Create a file if absent, using a temporary path so readers never see a partial write."""
    if exists(path):
        return
    fs, fs_path = _resolve_filesystem(path)
    temp_path = temp_path_for(fs_path)
    fs.create_dir(posixpath.dirname(fs_path))
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, fs_path)


def first_line(path: str) -> str | None:
    """Return a file's first non-blank line without its BOM or line ending, or '' if it has none.

    Returns None if the file is missing or access is denied. Potentially transient errors are
    raised so that the task can be retried.
    """
    try:
        with _open_text(path) as stream:
            return _next_non_blank_line(stream).decode(errors="replace")
    except (FileNotFoundError, PermissionError):
        return None


def read_line_chunks(
    path: str, start: int, end: int | None, skip_header: bool
) -> Iterator[bytes]:
    """Yield chunks of whole lines that begin in the byte range ``[start, end)``.

    Reads to the end of the file if ``end`` is None.
    """
    with _open_text(path) as stream:
        if skip_header:
            _next_non_blank_line(stream)
        if start > stream.tell():
            stream.seek(start - 1)
            stream.readline()
        while end is None or stream.tell() < end:
            size = (
                _CHUNK_BYTES if end is None else min(_CHUNK_BYTES, end - stream.tell())
            )
            if not (chunk := stream.read(size)):
                return
            yield chunk if chunk.endswith(b"\n") else chunk + stream.readline()


def sha256(path: str) -> str:
    """Stream a file of any size and return its SHA-256 checksum as lowercase hex."""
    fs, fs_path = _resolve_filesystem(path)
    digest = hashlib.sha256()
    with fs.open_input_stream(fs_path, compression=None) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


@contextmanager
def _open_text(path: str) -> Iterator[io.BufferedReader]:
    """Open a file as a buffered byte stream, skipping any UTF-8 byte-order mark."""
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path)) as stream:
        if stream.peek().startswith(codecs.BOM_UTF8):
            stream.read(len(codecs.BOM_UTF8))
        yield stream


def _next_non_blank_line(stream: io.BufferedReader) -> bytes:
    lines = (line.removesuffix(b"\n").removesuffix(b"\r") for line in stream)
    return next((line for line in lines if line.strip(b" ")), b"")


def _list_children(folder: str) -> list[arrow_fs.FileInfo]:
    fs, fs_path = _resolve_filesystem(folder)
    children = fs.get_file_info(arrow_fs.FileSelector(fs_path, allow_not_found=True))
    return [info for info in children if _has_utf8_name(info)]


def _has_utf8_name(info: arrow_fs.FileInfo) -> bool:
    try:
        return bool(info.base_name)
    except UnicodeDecodeError as error:
        log.warning(
            "passing over %r, which cannot be opened: its name is not UTF-8",
            error.object,
        )
        return False


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and the path within it."""
    uri = _URI_PATTERN.fullmatch(path)
    if uri is None:
        return arrow_fs.LocalFileSystem(), path
    root = f"{_SCHEME_ALIASES.get(uri['scheme'], uri['scheme'])}://{uri['host'] or ''}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = arrow_fs.FileSystem.from_uri(root)
    fs, prefix = _filesystem_cache[root]
    return fs, prefix.rstrip("/") + (uri["path"] or "")
