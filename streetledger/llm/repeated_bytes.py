"""Remove repeated byte strings using suffix arrays and longest-previous-factor (LPF) arrays.

A suffix's longest earlier match is one of two candidates: the nearest suffix with a smaller text
position on either side of it in the suffix array (Crochemore and Ilie, "Computing Longest Previous
Factor in Linear Time", 2008). `passages` partitions the corpus into shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from streetledger.llm.corpus import join_sparse_annotations
from streetledger.llm.passages import (
    RepeatSearchConfig,
    ranges_outside_spans,
    find_repeated_spans,
)
from streetledger.llm.suffixes import NearestSmallerValues, SuffixArray
from streetledger.llm.texts import WHITE_SPACE, ByteSequences, to_utf8_bytes
from streetledger.operators.frames import with_computed

# With 16-bit positions, each sort pass triples the sorted prefix length and fits in the CPU cache.
SHARD_BYTES = (1 << 16) - 1

# Maximum number of bytes to scan for a word boundary when trimming a span.
LONGEST_WORD = 32

_SPAN_REMOVAL_SCHEMA = "kept binary, spans array<struct<begin: long, end: long>>"
_SPANS_TYPE = pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()}))


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    whole_words: bool = False,
) -> DataFrame:
    """Add `spans`, the byte ranges to remove from each text, and `kept`, its remaining bytes.

    A byte is removed if it is part of a substring of `min_bytes` bytes that also starts earlier, in
    the same document or one with a smaller `doc_id`. If `keep_first` is false, any other occurrence
    counts. Matches may overlap, never cross documents, and are evaluated on the original input.
    `whole_words` trims each span to word boundaries, or to character boundaries in text without
    spaces, so that `kept` is valid UTF-8.

    Null or short texts have no spans. Null ids sort last, and ties on id are broken deterministically
    by text. Rows with the same id and text get the same result: with `keep_first` neither counts as
    earlier, and without it each is a duplicate of the other. Existing `spans` and `kept` columns are
    replaced.
    """
    find_repeats = partial(_repeated_windows, window=min_bytes, keep_first=keep_first)
    search = RepeatSearchConfig(ByteSequences, min_bytes, SHARD_BYTES, find_repeats)
    annotated_docs = join_sparse_annotations(docs, *find_repeated_spans(docs, search))

    @arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(to_utf8_bytes(texts), spans.to_pylist(), whole_words)

    return with_computed(
        annotated_docs.drop("kept"), kept=remove_spans_udf("text", "spans")
    ).withColumns({"spans": col("kept.spans"), "kept": col("kept.kept")})


def longest_previous_factors(
    shard: ByteSequences, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the LPF array for positions with at least `depth` bytes remaining in their text.

    Returns those positions, the length of each one's longest match at an earlier such position
    (capped at `depth`), and the start position of that match.
    """
    suffix_array = SuffixArray(shard.symbols, depth)
    text_ends = np.repeat(shard.bounds[1:], np.diff(shard.bounds))
    starts = suffix_array.order[
        text_ends[suffix_array.order] - suffix_array.order >= depth
    ]
    positions = starts.astype(np.int32)
    nearest_smaller = NearestSmallerValues(positions)
    ranks = np.arange(len(starts))
    match_lengths = np.zeros_like(starts)
    match_starts = starts
    for neighbours in (
        nearest_smaller.before(ranks, positions),
        nearest_smaller.after(ranks, positions),
    ):
        candidate_starts = starts.take(neighbours, mode="clip")
        prefix_lengths = suffix_array.common_prefixes(starts, candidate_starts) * (
            candidate_starts < starts
        )
        match_starts = np.where(
            prefix_lengths > match_lengths, candidate_starts, match_starts
        )
        match_lengths = np.maximum(match_lengths, prefix_lengths)
    return starts, match_lengths, match_starts


def _repeated_windows(
    shard: ByteSequences, window: int, keep_first: bool
) -> np.ndarray:
    starts, match_lengths, match_starts = longest_previous_factors(shard, window)
    is_repeated = np.zeros(len(shard.symbols), bool)
    is_repeated[starts[match_lengths >= window]] = True
    if not keep_first:
        # A second occurrence can only match the first, so this marks every first occurrence.
        is_repeated[match_starts[match_lengths >= window]] = True
    return is_repeated


def _remove_spans(
    texts: list[bytes], spans: list[list[dict] | None], whole_words: bool
) -> pa.Array:
    cleaned_texts, removed_spans = [], []
    for text, text_spans in zip(texts, spans, strict=True):
        text_spans = text_spans or []
        if whole_words:
            trimmed = (
                (
                    _find_cut_boundary(text, span["begin"], 1),
                    _find_cut_boundary(text, span["end"], -1),
                )
                for span in text_spans
            )
            text_spans = [
                {"begin": begin, "end": end} for begin, end in trimmed if begin < end
            ]
        cleaned_texts.append(
            b"".join(
                text[byte_range] for byte_range in ranges_outside_spans(text_spans)
            )
        )
        removed_spans.append(text_spans)
    columns = [
        pa.array(cleaned_texts, pa.binary()),
        pa.array(removed_spans, _SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(columns, ["kept", "spans"])


def _find_cut_boundary(text: bytes, position: int, direction: int) -> int:
    """Return the nearest word boundary in `direction`, falling back to a UTF-8 character boundary."""
    for candidate in range(position, position + direction * LONGEST_WORD, direction):
        if candidate in (0, len(text)) or text[candidate - 1] in WHITE_SPACE:
            return candidate
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += direction
    return position
