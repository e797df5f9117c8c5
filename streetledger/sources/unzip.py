"""Executor-side helpers for reading ZIP archives, which Spark does not support natively.

Entries are streamed in chunks, so a task never holds a whole decompressed file in memory. This
module imports nothing from the package and is serialised with the tasks, so the package does not
need to be installed on executors.
"""

import io
import lzma
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow.fs import FileSystem

PIECE_CHARS = 1 << 18
ROWS_PER_BATCH = 64

# Errors raised by corrupt, encrypted or unsupported archives. Storage errors are excluded so that
# Spark retries them.
CORRUPT_ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)
_IN_MEMORY_ZIP_ERRORS = (*CORRUPT_ZIP_ERRORS, OSError, OverflowError)

_BLANK_CHARS = "".join(map(chr, range(0x21)))


@contextmanager
def open_stored(address: str) -> Iterator[ZipFile]:
    """Open an archive on shared storage, reading only the requested byte ranges."""
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))
    with filesystem.open_input_file(path) as stream, ZipFile(stream) as archive:
        yield archive


def verify_checksum(archive: ZipFile, entry: ZipInfo) -> None:
    """Read an entry in full, raising on a checksum mismatch."""
    with archive.open(entry) as stream:
        while stream.read(PIECE_CHARS):
            pass


def list_entry_names(content: bytes | None) -> list[str] | None:
    """Return entry names without decompressing, or None if the central directory is unreadable."""
    try:
        return ZipFile(io.BytesIO(content or b"")).namelist()
    except _IN_MEMORY_ZIP_ERRORS:
        return None


def iter_selected_chunks(
    content: bytes, name_filter: Callable[[str], bool]
) -> Iterator[tuple]:
    """Yield the `iter_line_chunks` output of each matching entry, prefixed with the entry name.

    A single pass decompresses matching entries and verifies the checksums of the rest. If the
    archive or any entry is corrupt, the output ends with a row of nulls.
    """
    try:
        archive = ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            if name_filter(entry.filename):
                yield from (
                    (entry.filename, *chunk)
                    for chunk in iter_line_chunks(archive, entry)
                )
            else:
                verify_checksum(archive, entry)
    except _IN_MEMORY_ZIP_ERRORS:
        yield None, None, None


def iter_line_chunks(
    archive: ZipFile, entry: ZipInfo
) -> Iterator[tuple[int, list[str]]]:
    """Yield an entry's non-blank lines in chunks, as `(first_line_no, lines)` tuples."""
    first_line_no = 0
    with io.TextIOWrapper(
        archive.open(entry), encoding="utf-8", errors="replace"
    ) as reader:
        while chunk := reader.read(PIECE_CHARS) + reader.readline():
            lines = [line for line in chunk.split("\n") if line.lstrip(_BLANK_CHARS)]
            yield first_line_no, lines
            first_line_no += len(lines)


def make_arrow_flat_map(
    flat_map_fn: Callable[..., Iterable[tuple]], schema: pa.Schema
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that applies `flat_map_fn` per row and batches the output."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for values in zip(*batch.columns, strict=True):
                for row in flat_map_fn(*(value.as_py() for value in values)):
                    rows.append(row)
                    if len(rows) == ROWS_PER_BATCH:
                        yield to_record_batch(rows)
                        rows = []
        if rows:
            yield to_record_batch(rows)

    return map_batches
