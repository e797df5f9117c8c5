"""Partition a corpus into small shards so that per-shard indexes find every repeated window.

A *window* is a fixed number of consecutive symbols (bytes or words) in one text. Its *anchor* is
its minimizer: the minimum hash of the k-grams it contains (Schleimer et al., "Winnowing", 2003),
so identical windows have the same anchor. A *piece* is a substring whose windows share an anchor.
Pieces are partitioned by anchor, so no match is lost across shards.

Three optimisations limit the number and size of the shards:

- A piece with a unique anchor cannot match, so its text is never shuffled.
- Only the first and last copies of identical pieces are indexed. The result for the last applies
  to every copy but the first, so indexing cost does not grow with the number of duplicates.
- A skewed anchor with too many distinct pieces, such as at the boundary of a common passage, is
  split: its pieces are repartitioned by longer k-grams, and ultimately by the whole window.

Duplicates are only combined in partial aggregates and in joins where each side has its own shuffle,
so adaptive query execution (AQE) can split skewed keys. The text of identical pieces is sent to
their shard only once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from streetledger.llm import arrays
from streetledger.llm.batches import iter_row_slices, rebatch_by_group
from streetledger.llm.corpus import (
    Store,
    store_bucketed_texts,
    document_key,
    map_arrow_batches,
    deduplicate_by_key,
    split_by_bloom_filter,
    stored,
    with_text,
    working_tables,
)
from streetledger.llm.suffixes import MAX_SYMBOLS
from streetledger.llm.texts import ByteSequences, WordSequences, to_utf8_bytes
from streetledger.operators.frames import with_computed

# An anchor is repartitioned if it has many distinct pieces and their total size exceeds this.
ANCHOR_BYTES = 1 << 18

# Cardinality threshold: each distinct piece sets one of 64 bits, and about 175 set this many.
VARIED_BITS = 60

MAX_WINDOW = 1 << 14
_TILE_WINDOWS = 1 << 15

# Adds a `text` column by looking up each row's `key`.
Fetch = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Configuration for a repeated-window search.

    `repeated` indexes the pieces of one shard (about `shard_bytes` in size) and returns a boolean
    mask marking each symbol at which a repeated window starts.
    """

    units: type[ByteSequences] | type[WordSequences]
    window: int
    shard_bytes: int
    repeated: Callable[[ByteSequences | WordSequences], np.ndarray]

    def __post_init__(self):
        if not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(
                f"A window has 1 to {MAX_WINDOW} symbols, not {self.window}"
            )


def find_repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the maximal `spans` of repeated symbols for each document `key` that has a repeat.

    Spans are half-open (`begin`, `end`) pairs in ascending order. The second result is the output of
    `store_bucketed_texts` for all candidate documents, including Bloom filter false positives.
    """
    texts = docs.select(
        document_key(docs).alias("key"), docs["text"].cast("binary").alias("text")
    )
    reach = max(1, search.window * 3 // 4)
    with working_tables(docs.sparkSession) as store:
        pieces = _find_candidate_pieces(texts, search, reach, store)
        candidate_texts = store_bucketed_texts(_filter_candidate_texts(pieces, texts))
        spans = _spans(
            pieces,
            lambda df: with_text(df, "key", candidate_texts),
            search,
            reach,
            store,
        )
        return stored(spans), candidate_texts


def _spans(
    pieces: DataFrame,
    fetch_text: Fetch,
    search: RepeatSearchConfig,
    reach: int,
    store: Store,
) -> DataFrame:
    """Return the maximal `spans` for each `key`, with anchors chosen from `reach` k-grams per window."""
    piece_spans = _search_pieces(
        _deduplicate_pieces(pieces.filter(~col("crowded")), fetch_text), search
    )
    if not pieces.filter("crowded").isEmpty():
        skewed_pieces = store(
            _first_and_last_copies(
                _deduplicate_pieces(pieces.filter("crowded"), fetch_text)
            )
        )
        skewed_spans = _search_skewed_pieces(
            skewed_pieces, search, max(1, reach // 20), store
        )
        piece_spans = piece_spans.union(skewed_spans.select("key", inline("spans")))
    piece_spans = piece_spans.select(
        "key.anchor", "key.digest", "key.first", "key.later", "begin", "end"
    )
    matched_pieces = pieces.join(piece_spans, ["anchor", "digest"]).filter(
        "(place != first) = later"
    )
    absolute_bounds = [
        (col("place.start") + col(bound)).alias(bound) for bound in ("begin", "end")
    ]
    spans_by_key = matched_pieces.groupBy("place.key").agg(
        collect_set(struct(*absolute_bounds)).alias("spans")
    )
    return merge_spans(spans_by_key)


def _search_skewed_pieces(
    texts: DataFrame, search: RepeatSearchConfig, reach: int, store: Store
) -> DataFrame:
    """Find the `spans` of skewed pieces by treating them as `texts` and re-splitting with a smaller `reach`."""
    pieces = _find_candidate_pieces(texts, search, reach, store)
    candidate_texts = deduplicate_by_key(_filter_candidate_texts(pieces, texts))
    return _spans(
        pieces, lambda df: df.join(candidate_texts, "key"), search, reach, store
    )


def merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans` for each `key` and return them in ascending order.

    With begins and ends sorted independently, a gap occurs wherever a begin exceeds the previous end.
    """
    sorted_bounds = with_computed(
        df, begins=sort_array("spans.begin"), ends=sort_array("spans.end")
    )

    def has_gap_before(index: Column) -> Column:
        return coalesce(get("begins", index) > get("ends", index - 1), lit(True))

    begins = F.filter("begins", lambda _, index: has_gap_before(index)).alias("begin")
    ends = F.filter("ends", lambda _, index: has_gap_before(index + 1)).alias("end")
    return sorted_bounds.select("key", arrays_zip(begins, ends).alias("spans"))


def _find_candidate_pieces(
    texts: DataFrame, search: RepeatSearchConfig, reach: int, store: Store
) -> DataFrame:
    """Locate the pieces whose anchor occurs more than once, flagging skewed anchors as `crowded`."""
    piece_ddl = (
        "anchor long, digest long, start int, offset int, bytes int, recurs boolean"
    )
    schema = StructType([texts.schema["key"], *StructType.fromDDL(piece_ddl)])
    # Eight distinct pieces per required bit almost certainly reach the threshold and still fit in a shard.
    num_set_bits = expr("bit_count(bit_or(shiftleft(1L, int(digest & 63))))")
    is_high_cardinality = num_set_bits >= min(
        VARIED_BITS, MAX_SYMBOLS // (32 * search.window)
    )
    is_skewed = is_high_cardinality & (F.sum("bytes") > ANCHOR_BYTES) & (reach > 1)
    occurrences = F.sum(1 + col("recurs").cast("int"))
    with working_tables(texts.sparkSession) as store_temp:
        pieces = store_temp(
            map_arrow_batches(texts, _split_into_pieces, schema, search, reach)
        )
        anchor_stats = pieces.groupBy("anchor").agg(
            occurrences.alias("uses"), is_skewed.alias("crowded")
        )
        candidates = pieces.join(store_temp(anchor_stats.filter("uses > 1")), "anchor")
        location = struct("key", "start").alias("place")
        return store(
            candidates.select(
                "anchor", "digest", "crowded", location, "offset", "bytes"
            )
        )


def _filter_candidate_texts(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Use a Bloom filter to select the `texts` that may contain one of the `pieces`."""
    candidate_texts, _ = split_by_bloom_filter(
        texts, texts["key"], pieces.select("place.key")
    )
    return candidate_texts


def _deduplicate_pieces(pieces: DataFrame, fetch_text: Fetch) -> DataFrame:
    """Return each distinct piece's `text`, `first` location and, if duplicated, `last` location."""
    distinct_pieces = pieces.groupBy("anchor", "digest").agg(
        F.min(struct("place", "offset", "bytes")).alias("at"),
        when(count("*") > 1, F.max("place")).alias("last"),
    )
    locations = distinct_pieces.select(
        "anchor", "digest", "at.place.*", "at.offset", "at.bytes", "last"
    )
    first_location = struct("key", "start").alias("first")
    piece_text = substring("text", col("offset") + 1, col("bytes")).alias("text")
    return fetch_text(locations).select(
        "anchor", "digest", first_location, "last", piece_text
    )


def _first_and_last_copies(distinct_pieces: DataFrame) -> DataFrame:
    """Return the `text` of each piece's first and last copy, with a `key` that sorts in corpus order."""
    locations = posexplode(array("first", "last")).alias("number", "place")
    copies = distinct_pieces.select("*", locations).filter(col("place").isNotNull())
    is_later_copy = (col("number") > 0).alias("later")
    return copies.select(
        struct("place", is_later_copy, "anchor", "digest", "first").alias("key"), "text"
    )


def _search_pieces(distinct_pieces: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    shards = _first_and_last_copies(distinct_pieces.repartition("anchor")).select(
        "key", "key.anchor", "text"
    )
    schema = StructType([shards.schema["key"]]).add("begin", "long").add("end", "long")
    return map_arrow_batches(
        shards.sortWithinPartitions("anchor", "key"), _search_shards, schema, search
    )


def _split_into_pieces(
    batches, search: RepeatSearchConfig, reach: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_row_slices(batches):
        sequences = search.units(texts)
        eligible_rows = np.flatnonzero(np.diff(sequences.bounds) >= search.window)
        if not len(eligible_rows):
            continue
        run_starts, anchors, recurs = _anchor_runs(
            sequences.symbols, search.window, reach
        )

        # Runs are computed over the concatenated texts, so exclude windows that cross a text boundary.
        window_stops = sequences.bounds[1:] - search.window + 1
        boundaries = np.concatenate(
            [run_starts, sequences.bounds[eligible_rows], window_stops[eligible_rows]]
        )
        boundaries, _ = arrays.unique_counts(boundaries)
        row_indices = np.searchsorted(sequences.bounds, boundaries[:-1], "right") - 1
        piece_counts = np.where(
            boundaries[:-1] < window_stops[row_indices],
            -(-np.diff(boundaries) // reach),
            0,
        )
        run_indices = arrays.lengths_to_segment_ids(piece_counts)
        begins = boundaries[run_indices] + arrays.concat_ranges(0, piece_counts) * reach
        ends = (
            np.minimum(begins + reach, boundaries[run_indices + 1]) + search.window - 1
        )
        row_indices = row_indices[run_indices]
        run_indices = np.searchsorted(run_starts, begins, "right") - 1

        raw_bytes, itemsize = sequences.symbols.tobytes(), sequences.symbols.itemsize
        spans = zip(
            (begins * itemsize).tolist(), (ends * itemsize).tolist(), strict=True
        )
        digests = np.array(
            [xxhash.xxh3_64_intdigest(raw_bytes[begin:end]) for begin, end in spans],
            np.uint64,
        )
        offsets, sizes = sequences.byte_spans(row_indices, begins, ends)
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "anchor": anchors[run_indices].view(np.int64),
                "digest": digests.view(np.int64),
                "start": (begins - sequences.bounds[row_indices]).astype(np.int32),
                "offset": offsets.astype(np.int32),
                "bytes": sizes.astype(np.int32),
                "recurs": recurs[run_indices],
            }
        )


def _anchor_runs(symbols: np.ndarray, window: int, reach: int) -> list[np.ndarray]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's start, its anchor, and whether that anchor recurs nearby. Two windows in the
    same piece can only be identical if the anchor recurs.
    """
    tile_runs = []
    for tile_start in range(0, len(symbols) - window + 1, _TILE_WINDOWS):
        tile = symbols[tile_start : tile_start + _TILE_WINDOWS + window + reach]
        hashes = arrays.window_hashes(tile, window - reach + 1)
        min_hashes = arrays.window_minima(hashes, reach)[:_TILE_WINDOWS]
        starts = np.flatnonzero(arrays.is_run_start(min_hashes))
        anchors = min_hashes[starts]
        unique_hashes, counts = arrays.unique_counts(hashes[hashes <= anchors.max()])
        tile_runs.append(
            (
                tile_start + starts,
                anchors,
                counts[np.searchsorted(unique_hashes, anchors)] > 1,
            )
        )
    starts, anchors, recurs = (
        np.concatenate(column) for column in zip(*tile_runs, strict=True)
    )
    is_run_start = arrays.is_run_start(anchors)
    return [starts[is_run_start], anchors[is_run_start], recurs[is_run_start]]


def _search_shards(batches, search: RepeatSearchConfig) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_group(batches, ["anchor"], search.shard_bytes):
        sequences = search.units(to_utf8_bytes(shard["text"]))
        starts = np.flatnonzero(search.repeated(sequences))
        row_indices = np.searchsorted(sequences.bounds, starts, "right") - 1
        starts -= sequences.bounds[row_indices]
        row_indices, begins, ends = _merge_ranges(
            row_indices, starts, starts + search.window
        )
        spans = pa.table(
            {"key": shard["key"].take(row_indices), "begin": begins, "end": ends}
        )
        yield from spans.to_batches()


def _merge_ranges(
    row_indices: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent ranges within each row. Input must be sorted by row index and begin."""
    row_offsets = row_indices << 32
    max_ends = np.maximum.accumulate(row_offsets + ends)
    is_range_start = np.ones(len(row_indices), bool)
    is_range_start[1:] = (row_offsets + begins)[1:] > max_ends[:-1]
    return [
        row_indices[is_range_start],
        begins[is_range_start],
        (max_ends - row_offsets)[np.roll(is_range_start, -1)],
    ]


def ranges_outside_spans(spans: list[dict] | None) -> Iterator[slice]:
    """Yield the slices of a text before, between and after its `spans`."""
    position = 0
    for span in spans or ():
        yield slice(position, span["begin"])
        position = span["end"]
    yield slice(position, None)
