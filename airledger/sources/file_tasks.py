"""Executor-side functions for listing, writing and extracting files.

This module is serialized to the executors with each job, so it must not import from airledger.
"""

import hashlib
import io
import re
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import date
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs

ARCHIVES = pa.schema(
    [
        ("file_name", pa.string()),
        ("archive_name", pa.string()),
        ("month_start", pa.date32()),
        ("size", pa.int64()),
        ("position", pa.float64()),
    ]
)
LINES = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member_name", pa.string()),
        ("line_no", pa.int64()),
        ("status", pa.string()),
        ("line_text", pa.string()),
    ]
)
LISTING = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member_name", pa.string()),
        ("month_start", pa.date32()),
        ("status", pa.string()),
        ("member_bytes", pa.int64()),
        ("member_sha256", pa.string()),
        ("member_path", pa.string()),
    ]
)

# Use large chunks because each read from an object store is a separate request.
_CHUNK_BYTES = 4 << 20
_MAX_NAME_LENGTH = 200
_GOLDEN_RATIO = (5**0.5 - 1) / 2


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def file_name(name: str) -> str:
    """Percent-encode `name` as a single safe path segment, reversible with `unquote`.

    Slashes and a leading dot are escaped to prevent path traversal. A leading underscore is also
    escaped because Spark would treat the file as hidden.
    """
    escaped = quote(name, safe="")
    return (
        f"%{ord(escaped[0]):02X}{escaped[1:]}"
        if escaped.startswith((".", "_"))
        else escaped
    )


def list_folder(
    _: Iterator[pa.RecordBatch], source: str, pattern: str
) -> Iterator[pa.RecordBatch]:
    """List the non-hidden files in `source`, parsing the month from each name with `pattern`.

    `position` places each month's files on a [0, 1) ring, spaced by size and starting at a
    different offset per month. Equal ranges therefore hold roughly equal bytes for any subset of
    months, which keeps partitions balanced.
    """
    filesystem, folder = open_store(source)
    files_by_month = defaultdict(list)
    for entry in filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True)
    ):
        if entry.is_file and not entry.base_name.startswith((".", "_")):
            files_by_month[_parse_month(unquote(entry.base_name), pattern)].append(
                entry
            )
    for i, (month, entries) in enumerate(files_by_month.items()):
        rows = []
        position = i * _GOLDEN_RATIO
        total_size = sum(info.size + 1 for info in entries)
        for entry in entries:
            name = entry.base_name
            rows.append((name, unquote(name), month, entry.size, position % 1))
            position += (entry.size + 1) / total_size
        yield _to_record_batch(rows, ARCHIVES)


def save(batches: Iterator[pa.RecordBatch], target: str) -> Iterator[pa.RecordBatch]:
    """Write (name, bytes) rows to files, concatenating consecutive rows with the same name."""
    filesystem, folder = open_store(target)
    filesystem.create_dir(folder)
    rows = (
        (name.as_py(), part.as_py())
        for batch in batches
        for name, part in zip(*batch.columns)
    )
    for name, parts in groupby(rows, itemgetter(0)):
        temp_path = _temp_path(folder)
        _write(filesystem, temp_path, map(itemgetter(1), parts))
        filesystem.move(temp_path, f"{folder}/{file_name(name)}")
    yield from ()


def extract(
    batches: Iterator[pa.RecordBatch], source: str, target: str, by_month: bool
) -> Iterator[pa.RecordBatch]:
    """Extract each listed archive in `source` to its own directory under `target`."""
    filesystem, root = open_store(target)
    filesystem.create_dir(root)
    for archive, stream in _open_archives(batches, source):
        name, month = archive["archive_name"], archive["month_start"]
        folder = f"{month}/{file_name(name)}" if by_month else file_name(name)
        members = _extract_archive(stream, filesystem, root, folder)
        rows = [
            (name, member, month, "ok", *info)
            for member, info in (members or {}).items()
        ]
        status = "unreadable" if members is None else "empty"
        yield _to_record_batch(
            rows or [(name, "", month, status, None, None, None)], LISTING
        )


def read_lines(
    batches: Iterator[pa.RecordBatch], source: str
) -> Iterator[pa.RecordBatch]:
    """Yield numbered lines from each listed archive's .csv members.

    An empty or unreadable archive yields a status row after any lines already emitted.
    """
    for archive, stream in _open_archives(batches, source):
        name, status = archive["archive_name"], "empty"
        try:
            for member, is_last, chunks in _iter_members(stream):
                next_line_no = 1
                for lines in (
                    _iter_lines(chunks) if is_last and member.endswith(".csv") else ()
                ):
                    numbered = enumerate(lines, next_line_no)
                    yield _to_record_batch(
                        [(name, member, n, "ok", line) for n, line in numbered], LINES
                    )
                    next_line_no, status = next_line_no + len(lines), "ok"
        except _CorruptArchiveError:
            status = "unreadable"
        if status != "ok":
            yield _to_record_batch([(name, "", 0, status, None)], LINES)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema)


def _parse_month(name: str, pattern: str) -> date | None:
    if match := re.fullmatch(pattern, name):
        with suppress(ValueError):
            return date(int(match[1]), int(match[2]), 1)
    return None


def _open_archives(
    batches: Iterator[pa.RecordBatch], source: str
) -> Iterator[tuple[dict, pa.NativeFile]]:
    filesystem, folder = open_store(source)
    for batch in batches:
        for archive in batch.to_pylist():
            with filesystem.open_input_file(
                f"{folder}/{archive['file_name']}"
            ) as stream:
                yield archive, stream


def _iter_members(stream: pa.NativeFile) -> Iterator[tuple[str, bool, Iterator[bytes]]]:
    """Yield each file member's name, whether it is the last with that name, and its byte chunks.

    Every member is decompressed exactly once, even if the caller skips it, so that any corruption
    raises `_CorruptArchiveError`.
    """

    def read_chunks(entry: zipfile.ZipInfo) -> Iterator[bytes]:
        with _translate_archive_errors(), archive.open(entry) as content:
            while chunk := content.read(_CHUNK_BYTES):
                yield chunk

    with _translate_archive_errors():
        archive = zipfile.ZipFile(
            io.BufferedReader(_SeekableReader(stream), _CHUNK_BYTES)
        )
    for entry in archive.infolist():
        if not entry.filename.endswith("/"):
            content = read_chunks(entry)
            yield entry.filename, entry is archive.getinfo(entry.filename), content
            for _ in content:
                pass


def _extract_archive(
    stream, filesystem: fs.FileSystem, root: str, folder: str
) -> dict[str, tuple] | None:
    """Extract an archive and return each member's size, SHA-256 and path, or None if corrupt.

    Members are staged as temporary files and moved into place once the whole archive is verified.
    """
    temp_paths, members = {}, {}
    try:
        for name, is_last, chunks in _iter_members(stream):
            if is_last:
                path = f"{folder}/{_member_file_name(name)}"
                temp_paths[path] = _temp_path(root)
                members[name] = (*_write(filesystem, temp_paths[path], chunks), path)
    except _CorruptArchiveError:
        for temp_path in temp_paths.values():
            filesystem.delete_file(temp_path)
        return None
    if temp_paths:
        filesystem.create_dir(f"{root}/{folder}")
    for path, temp_path in temp_paths.items():
        filesystem.move(temp_path, f"{root}/{path}")
    return members


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[list[str]]:
    """Decode byte chunks into batches of complete lines. A trailing LF adds no empty line."""
    remainder = b""
    for chunk in chunks:
        complete_lines, line_feed, remainder = (remainder + chunk).rpartition(b"\n")
        if line_feed:
            yield complete_lines.decode(errors="replace").split("\n")
    if remainder:
        yield [remainder.decode(errors="replace")]


def _member_file_name(member_name: str) -> str:
    """Return a safe file name, replacing an empty or overlong one with its hash and suffix."""
    name = file_name(member_name)
    if 0 < len(name) <= _MAX_NAME_LENGTH:
        return name
    return (
        f"{hashlib.sha256(name.encode()).hexdigest()}+{name[-_MAX_NAME_LENGTH // 2 :]}"
    )


def _temp_path(folder: str) -> str:
    """Return a hidden temporary path, so failed or retried tasks never expose a partial file."""
    return f"{folder}/.draft-{uuid.uuid4().hex}"


def _write(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> tuple[int, str]:
    """Write `chunks` to a new file and return its size and SHA-256."""
    size, digest = 0, hashlib.sha256()
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 16
    ) as out:
        for chunk in chunks:
            size += out.write(chunk)
            digest.update(chunk)
    return size, digest.hexdigest()


@contextmanager
def _translate_archive_errors() -> Iterator[None]:
    """Wrap codec-specific errors in `_CorruptArchiveError`.

    Storage and memory errors propagate unchanged so that Spark retries the task.
    """
    try:
        yield
    except (_StorageError, MemoryError):
        raise
    except Exception as error:
        raise _CorruptArchiveError from error


class _CorruptArchiveError(Exception):
    """Raised when an archive cannot be fully extracted."""


class _StorageError(Exception):
    """Raised when a storage read fails, which does not imply a corrupt archive."""


class _SeekableReader(io.RawIOBase):
    """Arrow file wrapper that distinguishes storage failures from corrupt archive offsets."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._size = stream.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            content = self._stream.read_at(bytes_to_read, self._position)
        except OSError as error:
            raise _StorageError(error) from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if not 0 <= position <= self._size:
            raise OSError(f"offset {position} lies outside the archive")
        self._position = position
        return position
