"""An FM-index over word IDs (Ferragina and Manzini, FOCS 2000) with vectorised batch search.

Each search tracks a suffix array interval. Intervals are passed as a two-row array of lower and upper bounds.
"""

import numpy as np

from giftpanel.llm.words import concat_ranges, lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
# First frequency rank of each alphabet tier, most frequent first. Tiers use 4, 8, 12 and unbounded bits per code.
_TIER_STARTS = np.array([0, 16, 272, 4368])


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._blocks = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._blocks)).astype(
            np.int32
        )
        self.n_zeros = len(bits) - int(self._before[-1])
        self.nbytes = self._blocks.nbytes + self._before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        return self._before.take(block) + np.bitwise_count(
            self._blocks.take(block) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A sequence of small integers stored as one bit vector per tree level (Claude and Navarro, SPIRE 2012)."""

    def __init__(self, values: np.ndarray):
        alphabet_size = int(values.max(initial=0)) + 1
        values = values.astype(np.int32)
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels.append((bit, BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        ).astype(np.int32)
        self.nbytes = self._leaf_starts.nbytes + sum(
            level.nbytes for _, level in self._levels
        )

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before the corresponding position."""
        return self._descend(values, positions) - self._leaf_starts[values]

    def smallest(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum value in each interval. Intervals must be non-empty."""
        min_values = np.zeros(intervals.shape[1], np.int64)
        for _, level in self._levels:
            ones = level.rank(intervals)
            zeros = intervals - ones
            go_right = zeros[0] == zeros[1]
            min_values += min_values + go_right
            intervals = zeros + go_right * (ones + level.n_zeros - zeros)
        return min_values

    def _descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, level in self._levels:
            ones = level.rank(positions)
            zeros = positions - ones
            positions = zeros + (values >> bit & 1) * (ones + level.n_zeros - zeros)
        return positions


class CompressedSequence:
    """Wavelet trees that encode frequent symbols in fewer bits (alphabet partitioning; Barbay et al., ISAAC 2010)."""

    def __init__(self, symbols: np.ndarray):
        frequency_rank = np.argsort(np.argsort(-np.bincount(symbols), kind="stable"))
        self._tier = np.searchsorted(_TIER_STARTS, frequency_rank, "right") - 1
        self._code = frequency_rank - _TIER_STARTS[self._tier]
        tiers = self._tier[symbols]
        codes = self._code[symbols]
        self._tiers = WaveletTree(tiers)
        self._members = [
            WaveletTree(codes.compress(tiers == tier))
            for tier in range(tiers.max() + 1)
        ]
        self.nbytes = sum(tree.nbytes for tree in (self._tiers, *self._members))

    def rank(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before both bounds of its interval. Symbols must occur in the sequence."""
        tiers = self._tier[symbols]
        ranks = self._tiers.rank(tiers, intervals)
        for tier, tree in enumerate(self._members):
            if len(indices := np.flatnonzero(tiers == tier)):
                ranks[:, indices] = tree.rank(
                    self._code[symbols[indices]], ranks.take(indices, axis=1)
                )
        return ranks


class FMIndex:
    """An index over concatenated texts of the given ``lengths``, whose ``symbols`` are dense zero-based IDs.

    Stores the Burrows-Wheeler transform and each suffix's source text ID, but not the texts or the suffix array.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        corpus = np.zeros(len(symbols) + len(lengths), np.int64)
        corpus[concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)] = (
            symbols + 1
        )
        suffix_array = _build_suffix_array(corpus, int(lengths.max()))
        self._first_row = lengths_to_offsets(np.bincount(corpus))
        self._preceding = CompressedSequence(corpus[suffix_array - 1])
        self._owners = WaveletTree(
            np.repeat(np.arange(len(lengths)), lengths + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        n_texts: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``query[start:end]`` found in the first ``n_texts`` texts."""
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero((ends > starts) & (n_texts > 0))
        intervals = np.tile([[0], [self._first_row[-1]]], len(active))
        while len(active):
            positions = ends[active] - lengths[active] - 1
            symbols = query[positions] + 1
            n_prev_matches = intervals[1] - intervals[0]
            intervals = self._first_row[symbols] + self._preceding.rank(
                symbols, intervals
            )
            n_matches = intervals[1] - intervals[0]
            has_match = n_matches > 0
            narrowed = np.flatnonzero(has_match & (n_matches < n_prev_matches))
            has_match[narrowed] = (
                self._owners.smallest(intervals.take(narrowed, axis=1))
                < n_texts[active[narrowed]]
            )
            lengths[active] += has_match
            remaining = np.flatnonzero(has_match & (positions > starts[active]))
            active = active[remaining]
            intervals = intervals.take(remaining, axis=1)
        return lengths


def _build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` symbols. Each pass packs as many ranks as fit into a 63-bit sort key."""
    ranks, prefix_length = symbols.copy(), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros(len(ranks), np.int64)
        for i in range(63 // rank_bits):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length *= 63 // rank_bits
        if prefix_length >= depth:
            return order
        ranks[order] = lengths_to_offsets(np.diff(keys[order]) != 0)
