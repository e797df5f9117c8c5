"""Order MinHash: fingerprints whose similarity decreases with the edit distance between texts.

See Marcais et al., "Locality-Sensitive Hashing for the Edit Distance" (2019). A text's k-mers are
numbered by occurrence, making the sketch sensitive to repeats. Each of several random permutations
selects its lowest-ranked k-mers, which are hashed as a tuple in text order, making the sketch
sensitive to reordered passages too.

The permutations are generated together in rounds, as in Dahlgaard et al., "Fast Similarity
Sketching" (2017). Each permutation has a bin, every k-mer is assigned to every bin once, and
earlier assignments rank first. Only a text's first few hundred assignments can be selected, so the
cost per character does not grow with the number of permutations.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    lit,
    regexp_extract_all,
    zip_with,
)

from streetledger.llm import arrays
from streetledger.llm.batches import iter_text_slices
from streetledger.runtime.shipping import ship_package

# Each tuple hash is truncated to 16 bits and hex-encoded.
_DIGITS = 4

# Outside the Unicode range, so it cannot collide with a real character.
_PADDING_CODE_POINT = 0x110000


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of `orders` tuples, each with `tuple_size` k-mers of `kmer_chars` code points.

    `orders` is the number of permutations and must be a power of two.
    """

    kmer_chars: int = 8
    tuple_size: int = 2
    orders: int = 64

    def __post_init__(self):
        if min(self.kmer_chars, self.tuple_size) < 1 or self.orders not in (
            1 << np.arange(13)
        ):
            raise ValueError(
                f"Sizes must be positive and orders a power of two to 4096: {self}"
            )

    def fingerprint(self, text: str) -> str:
        """Compute the hex-encoded fingerprint of `text`."""
        kmers = self._numbered_kmers(text)
        selected_kmers = kmers[np.sort(self._least_positions(kmers), axis=0)]
        return (
            (arrays.mix64(reduce(arrays.chain, selected_kmers)) >> 48)
            .astype(">u2")
            .tobytes()
            .hex()
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching tuples (0 to 1)."""
        tuples = [
            regexp_extract_all(column, lit("." * _DIGITS), 0)
            for column in (left, right)
        ]
        matches = F.filter(
            zip_with(*tuples, lambda a, b: a == b), lambda is_match: is_match
        )
        return array_size(matches) / self.orders

    def _numbered_kmers(self, text: str) -> np.ndarray:
        """Hash each k-mer with its occurrence index and return the hashes in text order."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        pad_length = self.kmer_chars + self.tuple_size - 1 - len(code_points)
        if pad_length > 0:
            code_points = np.pad(
                code_points, (0, pad_length), constant_values=_PADDING_CODE_POINT
            )
        kmers = arrays.window_hashes(code_points, self.kmer_chars)
        index_bits = len(kmers).bit_length()
        indices = np.arange(len(kmers), dtype=np.uint64)
        sorted_keys = np.sort(kmers >> index_bits << index_bits | indices)
        run_starts = np.maximum.accumulate(
            indices * arrays.is_run_start(sorted_keys >> index_bits)
        )
        occurrence_indices = np.empty_like(indices)
        occurrence_indices[(sorted_keys & (1 << index_bits) - 1).view(np.int64)] = (
            indices - run_starts
        )
        return arrays.mix64(arrays.chain(kmers, occurrence_indices))

    def _least_positions(self, kmers: np.ndarray) -> np.ndarray:
        """Return the positions of the lowest-ranked k-mers, with one column per permutation.

        In round t, a k-mer is assigned to bin (a + t * b) mod `orders`, where a and the odd stride
        b are derived from its hash. Within a round, smaller hashes rank first.
        """
        num_assignments = self.orders * (2 * self.tuple_size + 6)
        while True:
            candidates = np.flatnonzero(
                kmers <= min((num_assignments << 64) // len(kmers), (1 << 64) - 1)
            )
            candidates = candidates[np.argsort(kmers[candidates])]
            rounds = np.arange(
                min(-(-num_assignments // len(kmers)), self.orders), dtype=np.uint16
            )
            starts, strides = (
                (kmers[candidates] >> shift).astype(np.uint16) for shift in (0, 16)
            )
            bin_ids = (starts + rounds[:, None] * (strides | 1)).ravel() & (
                self.orders - 1
            )
            bin_counts = np.bincount(bin_ids, minlength=self.orders)
            if bin_counts.min() >= self.tuple_size:
                selected_indices = (
                    np.cumsum(bin_counts)
                    - bin_counts
                    + np.arange(self.tuple_size)[:, None]
                )
                return candidates[
                    np.argsort(bin_ids, kind="stable")[selected_indices]
                    % len(candidates)
                ]
            num_assignments *= 2


def with_fingerprints(
    docs: DataFrame,
    sketch: OrderMinHash = OrderMinHash(),
    text_column: str = "text",
    output_column: str = "fingerprint",
) -> DataFrame:
    """Add `output_column` with the fingerprint of each full `text_column` value, without a shuffle.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same
    value. Null text is treated as empty, and text too short for one tuple is padded. An existing
    `output_column` is replaced.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        decoded = (
            raw.decode(errors="replace")
            for text_slice in iter_text_slices(texts)
            for raw in text_slice
        )
        return pa.array([sketch.fingerprint(text) for text in decoded], pa.string())

    return docs.withColumn(output_column, compute_fingerprints(text_column))
