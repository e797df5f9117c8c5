"""Suffix sorting and nearest-smaller-value searches within one shard."""

import numpy as np

from streetledger.llm.arrays import is_run_start

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 1


class SuffixArray:
    """Suffix array whose `order` sorts suffixes by their first `depth` symbols, then by position.

    Built by prefix doubling (Manber and Myers, 1993). Each pass packs as many ranks as possible
    into a sort key, so on a small shard the sorted depth grows by a factor of three or more.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size = len(symbols)
        if size > MAX_SYMBOLS:
            raise ValueError(f"A shard holds at most {MAX_SYMBOLS} symbols, not {size}")
        position_bits = size.bit_length()
        positions = np.arange(size, dtype=np.uint64)
        # Rank 0 is the sentinel for positions past the end.
        ranks = np.zeros(size + depth + 1, np.uint32)
        ranks[:size] = symbols.astype(np.uint32) + 1
        self._depth, self._ranks = depth, {1: ranks}
        sorted_depth = 1
        while True:
            rank_bits = int(ranks.max()).bit_length()
            next_depth = min(depth, sorted_depth * ((64 - position_bits) // rank_bits))
            keys = np.zeros(size, np.uint64)
            for shift in [
                *range(0, next_depth - sorted_depth, sorted_depth),
                next_depth - sorted_depth,
            ]:
                keys <<= rank_bits
                keys |= ranks[shift : shift + size]
            keys <<= position_bits
            keys |= positions
            keys.sort()
            self.order = (keys & (1 << position_bits) - 1).view(np.int64)
            if next_depth == depth:
                break
            ranks = np.zeros_like(ranks)
            ranks[self.order] = np.cumsum(
                is_run_start(keys >> position_bits), dtype=np.uint32
            )
            self._ranks[next_depth], sorted_depth = ranks, next_depth

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length per pair of distinct suffixes, up to `depth`."""
        lcp = np.zeros(len(left), np.int64)
        remaining = self._depth
        for span, ranks in reversed(self._ranks.items()):
            for _ in range(remaining // span):
                left_ranks, right_ranks = (
                    ranks.take(pos + lcp, mode="clip") for pos in (left, right)
                )
                lcp += (left_ranks == right_ranks) * span
            remaining = span - 1
        return np.minimum(lcp, self._depth)


class NearestSmallerValues:
    """Finds the nearest value below a threshold using a sparse table of range minima."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._minima = {1: values}
        span = 1
        while 2 * span <= self._size:
            values = np.concatenate(
                [np.minimum(values[:-span], values[span:]), values[-span:]]
            )
            span *= 2
            self._minima[span] = values

    def before(self, positions: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the last index before each position with a value below its threshold, or -1."""
        for span, minima in reversed(self._minima.items()):
            starts = positions - span
            can_skip = (minima.take(starts, mode="clip") >= thresholds) & (starts >= 0)
            positions = positions - can_skip * span
        return positions - 1

    def after(self, positions: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the first index after each position with a value below its threshold.

        The result is `len(values)` where there is no such index.
        """
        positions = positions + 1
        for span, minima in reversed(self._minima.items()):
            positions += (minima.take(positions, mode="clip") >= thresholds) * span
        return np.minimum(positions, self._size)
