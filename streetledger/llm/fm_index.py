"""Per-shard FM-index that computes matching statistics by backward search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Ohlebusch,
Gog and Kuegel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes" (2010). The search is vectorised across all texts in a batch.
"""

import numpy as np

from streetledger.llm.arrays import lengths_to_offsets
from streetledger.llm.suffixes import NearestSmallerValues, SuffixArray

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Rank queries over a sequence, stored as one packed bit vector per symbol bit.

    Each level stores its nodes contiguously, left children first (Claude and Navarro, "The Wavelet
    Matrix", 2012), so large alphabets need no node pointers.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_right = symbols & (1 << bit) != 0
            packed = np.packbits(is_right, bitorder="little")
            words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
            word_ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append((words, word_ranks, len(symbols) - int(word_ranks[-1])))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        self._leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position in `pos`.

        `pos` may also be 2-D, with one column of positions per symbol.
        """
        return self._descend(symbols, pos) - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
        for bit, (words, word_ranks, n_zeros) in enumerate(self._levels):
            word_idx = pos >> 6
            rank1 = word_ranks[word_idx] + np.bitwise_count(
                words[word_idx] & _LOW_BIT_MASKS[pos & 63]
            )
            rank0 = pos - rank1
            pos = rank0 + (symbols >> bit & 1) * (rank1 + n_zeros - rank0)
        return pos


class FMIndex:
    """A full-text index that stores neither the texts nor their suffix array.

    Text `i` is `symbols[offsets[i] : offsets[i + 1]]`, and symbols are dense ids starting at 1. The
    index holds the Burrows-Wheeler transform (BWT) in a wavelet tree, the symbol counts, and the
    longest common prefix (LCP) array.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        n_texts = len(offsets) - 1
        max_depth = int(np.diff(offsets).max()) + 1
        # Append a unique terminator to each text for sorting, so matches cannot span texts.
        terminated = np.insert(symbols + (n_texts - 1), offsets[1:], np.arange(n_texts))
        suffixes = SuffixArray(terminated, max_depth)
        bwt = np.maximum(terminated[suffixes.order - 1] - (n_texts - 1), 0).astype(
            np.int32
        )
        self._size = len(terminated)
        self._counts = np.bincount(bwt)
        self._first_rows = lengths_to_offsets(self._counts)
        self._tree = WaveletTree(bwt, len(self._counts))
        lcp = suffixes.common_prefixes(suffixes.order[:-1], suffixes.order[1:])
        self._shared = np.pad(lcp.astype(np.min_scalar_type(max_depth)), 1)
        self._shallower = NearestSmallerValues(self._shared)

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        min_occurrences: int = 1,
        threshold: int = 0,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query texts.

        A match must occur at least `min_occurrences` times in the index. Encode symbols missing
        from the index as 0. The search of a text stops once a match of length `threshold` is no
        longer possible, so shorter matches may be reported as 0.
        """
        statistics = np.zeros(len(symbols), np.int64)
        starts, pos = offsets[:-1], offsets[1:] - 1
        intervals = np.repeat([[0], [self._size]], len(pos), axis=1)
        match_lens = np.zeros(len(pos), np.int64)
        while (
            active := pos - starts >= np.maximum(threshold - match_lens - 1, 0)
        ).any():
            state = starts, pos, intervals, match_lens
            starts, pos, intervals, match_lens = (
                arr.compress(active, axis=-1) for arr in state
            )
            query_symbols = symbols[pos]
            extended = self._first_rows[query_symbols] + self._tree.rank(
                query_symbols, intervals
            )
            found = (extended[1] - extended[0] >= min_occurrences) & (query_symbols > 0)
            retry_idx = np.flatnonzero(~found & (match_lens > 0))
            intervals = np.where(found, extended, intervals)
            match_lens = match_lens + found
            statistics[pos] = match_lens * found
            pos -= 1
            if len(retry_idx):
                pos[retry_idx] += 1
                intervals[:, retry_idx], match_lens[retry_idx] = self._parents(
                    *intervals[:, retry_idx]
                )
        return statistics

    def _parents(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the parent LCP intervals and their match lengths, trimming matches on the right."""
        depths = np.maximum(self._shared[starts], self._shared[ends])
        starts = np.maximum(self._shallower.before(starts + 1, depths), 0)
        ends = np.minimum(self._shallower.after(ends - 1, depths), self._size)
        return [starts, ends], depths
