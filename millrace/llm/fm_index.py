"""An FM-index (Ferragina and Manzini, 2000), built by each task over one shard of text.

All query methods are vectorized over arrays of queries.
"""

import numpy as np

from millrace.llm import arrays

# Sentinels: ``NOTHING`` pads phrases to a common length, and ``UNKNOWN`` marks a symbol absent from the indexed text.
NOTHING, UNKNOWN = -1, -2


class FMIndex:
    """Phrase search index over positive ``symbols``. Stores every ``sample_rate``-th text position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        self._preceding = _WaveletTree(symbols[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._rows = len(symbols)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match. ``phrases`` holds one phrase per row."""
        phrase_ids, low, high = self._search_backward(phrases)
        range_ids, offsets = arrays.segment_indices(high - low)
        return phrase_ids[range_ids], self._locate(low[range_ids] + offsets)

    def _search_backward(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and the bounds of their suffix array ranges."""
        active_ids = np.flatnonzero((phrases != UNKNOWN).all(axis=1))
        ranges = np.tile([[0], [self._rows]], len(active_ids))
        for column in phrases.T[::-1]:
            symbols = column[active_ids]
            non_padding = symbols != NOTHING
            ranges[:, non_padding] = self._preceding.sorted_rank(
                ranges[:, non_padding], symbols[non_padding]
            )
            has_match = ranges[0] < ranges[1]
            active_ids = active_ids[has_match]
            ranges = ranges[:, has_match]
        return active_ids, ranges[0], ranges[1]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array ``rows`` to text positions by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            sample_indices = self._sampled.rank(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols`` by prefix doubling. The last symbol must be unique.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    suffixes = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    depth = 1
    while len(tied):
        starts = suffixes[tied]
        keys = (rank[starts] << 32) | rank.take(starts + depth, mode="clip")
        order = keys.argsort()
        suffixes[tied] = starts = starts[order]
        run_starts, run_lengths = arrays.find_runs(keys[order])
        rank[starts] = tied[run_starts].repeat(run_lengths)
        tied = tied.compress((run_lengths > 1).repeat(run_lengths))
        depth = 2 * depth
    return suffixes


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = arrays.sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] & _bit_mask(positions) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & (_bit_mask(positions) - 1)
        )


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)


class _WaveletTree:
    """A wavelet tree with one bit vector per level, in which all left children precede all right children.

    It partitions on the least significant bit first, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            goes_right = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(goes_right))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbol at that position."""
        for level, bits in enumerate(self._levels):
            goes_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions
