"""Task-local shingling, one-permutation MinHash banding and exact Jaccard verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pandas as pd

from streetledger.llm import arrays
from streetledger.llm.texts import WordSequences

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. `percent` is the Jaccard similarity threshold for near-duplicates.

    A pair with Jaccard similarity s shares no band with probability (1 - s ** band_bins) ** bands.
    By default, this false negative rate is three in a million at the threshold and drops sharply
    above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 5

    def __post_init__(self):
        if min(self.shingle_words, self.percent, self.bands, self.band_bins) < 1:
            raise ValueError(f"All settings must be positive: {self}")

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text shorter than `shingle_words` is treated as a single shingle.
        """
        words = WordSequences(texts, lower=True)
        hashes = arrays.window_hashes(words.symbols, self.shingle_words)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(hashes[start : end - self.shingle_words + 1])
            else:
                shingles = arrays.window_hashes(words.symbols[start:end], end - start)
            sets.append(shingles[arrays.is_run_start(shingles)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: the minimum hash in each equal-width bin.

        Each empty bin copies the first non-empty bin in its own random probe sequence
        (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
        """
        n_bins = self.bands * self.band_bins
        hashes = np.concatenate(sets)
        bins = ((hashes >> 32) * n_bins >> 32).view(np.int64)
        min_hashes = np.full((len(sets), n_bins), _EMPTY)
        np.minimum.at(
            min_hashes.ravel(),
            arrays.lengths_to_segment_ids([*map(len, sets)]) * n_bins + bins,
            hashes,
        )

        filled = min_hashes != _EMPTY
        rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probes in self._probes:
            if not len(rows):
                break
            source_bins = probes[empty_bins]
            hit = filled[rows, source_bins]
            min_hashes[rows[hit], empty_bins[hit]] = min_hashes[
                rows[hit], source_bins[hit]
            ]
            rows, empty_bins = rows[~hit], empty_bins[~hit]
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the LSH bucket keys of each set, one hash per signature band."""
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.band_bins)
        band_ids = np.tile(np.arange(self.bands, dtype=np.uint64), (len(sets), 1))
        return reduce(arrays.chain, np.moveaxis(banded, 2, 0), band_ids).view(np.int64)

    def links(
        self, sets: list[np.ndarray], groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield verified edges (index pairs) connecting all near-duplicates in non-empty `sets`.

        Sets with the same value in `groups` are already connected. Each pass compares one pivot set
        with the rest, until all pending sets are in one component. Mutual near-duplicates need only
        one pass, and there are always fewer edges than input sets.
        """
        sizes = np.array([*map(len, sets)])
        shingles, vocabulary = pd.factorize(np.concatenate(sets))
        set_ids = arrays.lengths_to_segment_ids(sizes)
        is_shared = np.bincount(shingles)[shingles] > 1
        shared_counts = np.bincount(set_ids[is_shared], minlength=len(sets))
        # Prune sets with too few shared shingles to reach the similarity threshold.
        eligible = 100 * shared_counts >= self.percent * sizes
        candidates = np.flatnonzero(eligible)
        shingles = shingles[is_shared & eligible[set_ids]]
        sizes = sizes[eligible]
        offsets = arrays.lengths_to_offsets(shared_counts[eligible])
        groups = pd.factorize(groups[eligible])[0]

        pending, pivot = np.ones(len(candidates), bool), 0
        while (groups[pending] != groups[pending][:1]).any():
            in_pivot = np.zeros(len(vocabulary), np.int32)
            in_pivot[shingles[offsets[pivot] : offsets[pivot + 1]]] = 1
            overlap = np.add.reduceat(in_pivot[shingles], offsets[:-1], dtype=np.int64)
            is_similar = 100 * overlap >= self.percent * (
                sizes + sizes[pivot] - overlap
            )
            matches = np.flatnonzero(is_similar & (groups != groups[pivot]))
            matched_groups, first_idx = np.unique(groups[matches], return_index=True)
            yield from (
                (candidates[pivot], other) for other in candidates[matches[first_idx]]
            )
            groups[np.isin(groups, matched_groups)] = groups[pivot]
            pending[pivot] = False
            pivot = np.argmax(
                pending & (groups != np.bincount(groups[pending]).argmax())
            )

    @cached_property
    def _probes(self) -> np.ndarray:
        """Densification probe targets, indexed by attempt and bin. No bin repeats a target."""
        n_bins = self.bands * self.band_bins
        sort_keys = arrays.mix64(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        return np.argsort(sort_keys.reshape(n_bins, n_bins), axis=0)
