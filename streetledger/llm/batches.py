"""Rebatch Arrow data by byte size rather than row count to limit task memory usage."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streetledger.llm.arrays import lengths_to_offsets, is_run_start
from streetledger.llm.texts import to_utf8_bytes

# Small enough that arrays using several machine words per byte of text still fit in the CPU cache.
SLICE_BYTES = 1 << 20


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Yield UTF-8 encoded texts in slices of about SLICE_BYTES, without splitting any text."""
    for start, end in _slice_ranges(texts):
        yield to_utf8_bytes(texts[start:end])


def iter_row_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batch slices with about SLICE_BYTES of `text`, each with its UTF-8 encoded texts."""
    for batch in batches:
        for start, end in _slice_ranges(batch["text"]):
            yield batch[start:end], to_utf8_bytes(batch["text"][start:end])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str], max_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows at group boundaries. The input must be sorted by the integer `keys`.

    Each output table contains either at most `max_bytes` of `text` or a single group.
    """
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        row_offsets = group_offsets(table, keys)
        byte_offsets = lengths_to_offsets(_byte_lengths(table["text"]))[row_offsets]
        start = 0
        while True:
            end = max(
                start + 1,
                np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right")
                - 1,
            )
            # The last group may continue in the next batch.
            if end >= len(row_offsets) - 1:
                break
            yield table[row_offsets[start] : row_offsets[end]]
            start = end
        pending_batches = table[row_offsets[start] :].to_batches()
    if any(len(batch) for batch in pending_batches):
        yield pa.Table.from_batches(pending_batches)


def group_offsets(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the start offset of each run of equal `keys`, followed by the row count."""
    is_group_start = np.logical_or.reduce(
        [is_run_start(table[key].to_numpy()) for key in keys]
    )
    return np.append(np.flatnonzero(is_group_start), len(table))


def _byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _slice_ranges(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(_byte_lengths(texts))[:-1] // SLICE_BYTES)
    )
    return pairwise([*starts.tolist(), len(texts)])
