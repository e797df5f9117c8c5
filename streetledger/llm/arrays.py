"""Shared NumPy helpers for hashing and ragged arrays, used inside operator tasks."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# The C allocator mmaps fresh pages for any allocation larger than the largest it has freed.
# Freeing a large array now raises that threshold, so later batches' temporary arrays reuse memory.
np.empty(16 << 20, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of unsigned 64-bit hashes element-wise. Argument order matters."""
    combined = first * _MIX_MULTIPLIER_1
    combined ^= combined >> 29
    combined += second
    return combined


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` symbols in O(log width) passes."""
    hashes = symbols.astype(np.uint64)
    hashes += _MIX_MULTIPLIER_2
    hashes *= GOLDEN_GAMMA
    for step in _doubling_steps(width):
        hashes = chain(hashes[:-step], hashes[step:])
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def lengths_to_segment_ids(lengths) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(is_run_start(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))
