"""Pack documents into training sequences with balanced compute cost.

When attention is restricted to each piece, a sequence with one long piece costs more than one with
many short pieces, and the most expensive sequence determines the training step time. Documents are
bucketed into pools, and each pool is packed with longest-processing-time (LPT) scheduling (Graham,
1969): assign the most expensive remaining piece to the lowest-cost sequence with enough capacity.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from streetledger.llm import arrays
from streetledger.llm.batches import iter_text_slices
from streetledger.llm.buckets import assign_buckets
from streetledger.llm.tokens import Encoder, encoder_for
from streetledger.runtime.shipping import ship_package

# Target bytes of text per pool. Each pool needs less than one sequence of padding in total.
POOL_BYTES = 2 << 20

ID_BYTES = 4

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence `capacity` in tokens and the cost model: n tokens cost `linear` * n + `quadratic` * n^2.

    The default ratio models a transformer with hidden size d = 1,024, which costs 24 * d^2 per token
    and 4 * d per token pair.
    """

    capacity: int = 2048
    linear: float = 1.0
    quadratic: float = 1 / 6144

    def __post_init__(self):
        if self.capacity < 1 or min(self.linear, self.quadratic) < 0:
            raise ValueError(
                f"The capacity must be positive and no cost negative: {self}"
            )

    def cost(self, n_tokens):
        """Estimate the cost of a piece from its length. Also accepts an array of lengths."""
        return n_tokens * (self.linear + self.quadratic * n_tokens)

    def assign(self, lengths: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
        """Pack documents into the fewest sequences, yielding (sequence, offset, document, start, length).

        A piece that fits in no sequence is split to fill the one with the most free capacity, and
        the remainder is requeued.
        """
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        free_capacity = np.full(num_sequences, self.capacity)
        costs = np.zeros(num_sequences)
        pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
        heapq.heapify(pending)
        while pending:
            priority, doc_index, start = heapq.heappop(pending)
            remaining = -priority
            sequence_index = np.where(
                free_capacity >= remaining, costs, np.inf
            ).argmin()
            if free_capacity[sequence_index] < remaining:
                sequence_index = free_capacity.argmax()
            available = int(free_capacity[sequence_index])
            length = min(remaining, available)
            yield int(
                sequence_index
            ), self.capacity - available, doc_index, start, length
            free_capacity[sequence_index] -= length
            costs[sequence_index] += self.cost(length)
            if length < remaining:
                heapq.heappush(pending, (length - remaining, doc_index, start + length))


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    seed: int = 0,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `cost`, `ids` and ordered `pieces`.

    Each document is encoded with the `tokenizers` JSON file and terminated with `eos_id`. Every token
    belongs to exactly one piece. `ids` holds unpadded little-endian uint32 token ids. Sequence ids
    are unique but not consecutive, and the output is deterministic for the same rows and `seed`.

    A null or empty text encodes to just `eos_id`, and a long text spans several sequences. Every row
    is packed, including rows with null or duplicate ids. Other columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_pool(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        encoder = encoder_for(broadcast_tokenizer.value)
        return _pack_pool(
            key[0].as_py(), table.sort_by("draw"), encoder, eos_id, config
        )

    pools = assign_buckets(
        docs.select(col("doc_id").cast("long"), "text"), pool_bytes, seed
    ).rows
    flattened = pools.select("bucket", "draw", "row.*")
    return flattened.groupBy("bucket").applyInArrow(pack_pool, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `sequences` into one row per piece, with its `sequence_id` and its slice of `ids`."""
    byte_offset, byte_length = (col(name) * ID_BYTES for name in ("offset", "length"))
    token_ids = substring("ids", byte_offset.cast("int") + 1, byte_length.cast("int"))
    return sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", token_ids
    )


def _pack_pool(
    pool_id: int, table: pa.Table, encoder: Encoder, eos_id: int, config: PackingConfig
) -> pa.Table:
    encoded = [encoder.encode(texts) for texts in iter_text_slices(table["text"])]
    token_ids, token_counts = (
        np.concatenate(column) for column in zip(*encoded, strict=True)
    )
    token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_id)
    token_counts = token_counts + 1

    assignments = np.array(sorted(config.assign(token_counts.tolist())))
    sequence_indices, offsets, doc_indices, starts, lengths = assignments.T.copy()
    packed_ids = token_ids[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(token_counts)[doc_indices] + starts, lengths
        )
    ].astype("<u4")
    piece_bounds = arrays.lengths_to_offsets(np.bincount(sequence_indices))
    token_bounds = arrays.lengths_to_offsets(lengths)[piece_bounds]
    doc_ids = table["doc_id"].combine_chunks().take(doc_indices)
    pieces = pa.StructArray.from_arrays(
        [doc_ids, starts, lengths, token_counts[doc_indices], offsets],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.table(
        {
            "sequence_id": (pool_id << 32) + np.arange(sequence_indices[-1] + 1),
            "n_tokens": np.diff(token_bounds),
            "cost": np.bincount(sequence_indices, config.cost(lengths)),
            "ids": [
                chunk.tobytes() for chunk in np.split(packed_ids, token_bounds[1:-1])
            ],
            "pieces": pa.ListArray.from_arrays(piece_bounds.astype(np.int32), pieces),
        }
    )
