"""Flat byte and word array representations of a batch of texts within a task."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from streetledger.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class ByteSequences:
    """Concatenated texts. The bytes of text `i` are `symbols[bounds[i] : bounds[i + 1]]`."""

    def __init__(self, texts: list[bytes]):
        self.symbols = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = lengths_to_offsets([len(text) for text in texts])

    def byte_spans(self, text_indices, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Convert ranges of `symbols` to byte offsets and lengths within their source texts."""
        return starts - self.bounds[text_indices], ends - starts


class WordSequences:
    """Texts split into words. The word hashes of text `i` are `symbols[bounds[i] : bounds[i + 1]]`.

    `lower` lowercases ASCII letters only.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        # Pad the buffer so that an eight-byte read from anywhere in the last word stays in bounds.
        joined = b" ".join([b"", *texts, b" " * 8])
        self._data = joined.lower() if lower else joined
        self._origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        codes = np.frombuffer(self._data, np.uint8)
        is_whitespace = (codes == 32) | (codes - np.uint8(9) < 5)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self._starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)

    @cached_property
    def symbols(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        hashes = mix64(self.beginnings(8) + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        for offset in (8, 16, 24):
            remaining = self.lengths[long_words] - offset
            hashes[long_words] = mix64(
                hashes[long_words]
                ^ self._load(self._starts[long_words] + offset, remaining, 8)
            )
            long_words = long_words[remaining > 8]
        spans = zip(
            self._starts[long_words].tolist(),
            self.lengths[long_words].tolist(),
            strict=True,
        )
        digests = (
            xxhash.xxh3_64_intdigest(self._data[start : start + size])
            for start, size in spans
        )
        hashes[long_words] = np.fromiter(digests, np.uint64, len(long_words))
        return hashes

    def beginnings(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word, packed into an integer."""
        return self._load(self._starts, self.lengths, size)

    def byte_spans(self, text_indices, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Convert ranges of `symbols` to byte offsets and lengths within their source texts."""
        byte_starts = self._starts[starts]
        byte_ends = self._starts[ends - 1] + self.lengths[ends - 1]
        return byte_starts - self._origins[text_indices], byte_ends - byte_starts

    def _load(self, starts: np.ndarray, available: np.ndarray, size: int) -> np.ndarray:
        windows = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(available, size)]
