"""Shingle sets and PartEnum signatures. Similar sets are guaranteed to share a signature.

Similar sets have a small Hamming distance. PartEnum (Arasu, Ganti and Kaushik, "Efficient exact
set-similarity joins", VLDB 2006) hashes shingles into enough partitions that at least one contains
at most `TOLERATED` differences. Each partition is subdivided into `CELLS` cells, and a set emits a
signature for every combination of cells that omits `TOLERATED` of them. At least one combination
excludes all the differences, so both sets produce the same signature for it.

The partition count depends on set size, so sizes are grouped into bands, and two sets are compared
in the band of the larger one. Using slightly more partitions than required makes similar sets share
several signatures. If k are guaranteed to match, each set can prune the k - 1 signatures with the
fewest shingles, which are the most likely to produce false positives.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    hash_rows,
    is_run_start,
)
from starledger.llm.words import Words, hash_ngrams

CELLS, TOLERATED = 3, 1

_CELL_COMBINATIONS = list(itertools.combinations(range(CELLS), CELLS - TOLERATED))
# Number of cell combinations left intact in a partition with 0, 1, ... differences.
_INTACT_COMBINATION_COUNTS = np.array(
    [
        math.comb(CELLS - num_diffs, CELLS - TOLERATED)
        for num_diffs in range(TOLERATED + 2)
    ]
)
_BAND_GROWTH = 1.5
_SPARE_SHARE, _SPARE_DIFFERENCES = 0.1, 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`shingle_words`) and minimum Jaccard similarity (`percent`) for matching texts.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than `shingle_words`
    yields a single shingle of all its words. Shingles are identified by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and percent lies between 1 and 100"
            )

    def links(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and per-text offsets."""
        words = Words.of(texts)
        shingles, offsets = hash_ngrams(
            words.hashes(), words.bounds, self.shingle_words
        )
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = is_run_start(shingles)
        is_first[offsets[offsets < len(shingles)]] = True
        return shingles[is_first], offsets - np.searchsorted(
            np.flatnonzero(~is_first), offsets
        )

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures and the set index of each. Empty sets produce no signatures."""
        sizes = np.diff(offsets)
        max_match_sizes = sizes * 100 // self.percent
        band_limits = self._band_tops(max_match_sizes.max(initial=0))
        own_band, max_band = (
            band_limits[np.searchsorted(band_limits, size)]
            for size in (sizes, max_match_sizes)
        )
        nonempty_ids = np.flatnonzero(sizes)
        cross_band_ids = np.flatnonzero(max_band > own_band)
        set_ids = np.concatenate([nonempty_ids, cross_band_ids])
        band_limit = np.concatenate([own_band[nonempty_ids], max_band[cross_band_ids]])

        padded_diffs = (
            self._differences(band_limit, band_limit) * (1 + _SPARE_SHARE)
            + _SPARE_DIFFERENCES
        )
        num_partitions = np.ceil(padded_diffs / (TOLERATED + 1)).astype(np.int64)
        set_shingles = shingles[concat_ranges(offsets[set_ids], sizes[set_ids])]
        hash_sums, weights = _enumerate_signatures(
            set_shingles, sizes[set_ids], num_partitions
        )

        # Worst case: differences spread evenly across partitions change the most signatures.
        max_diffs = self._differences(
            sizes[set_ids], np.minimum(band_limit, max_match_sizes[set_ids])
        )
        base_diffs, remainder = np.divmod(max_diffs, num_partitions)
        min_shared = (num_partitions - remainder) * _INTACT_COMBINATION_COUNTS[
            base_diffs
        ] + remainder * _INTACT_COMBINATION_COUNTS[base_diffs + 1]
        counts = num_partitions * len(_CELL_COMBINATIONS)
        set_index, slot = _select_top_signatures(
            weights, counts, counts - min_shared + 1
        )
        selected = hash_sums[lengths_to_offsets(counts)[set_index] + slot]
        return hash_rows([selected, band_limit[set_index], slot]), set_ids[set_index]

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between matching sets of the given sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _band_tops(self, max_size: int) -> np.ndarray:
        """Return the upper bound of each size band. Matching sets are at most one band apart."""
        limits = [8]
        while limits[-1] < max_size:
            limits.append(
                max(int(limits[-1] * _BAND_GROWTH), limits[-1] * 100 // self.percent)
            )
        return np.array(limits)


def _enumerate_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_partitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of shingle hashes per set, partition and cell combination."""
    num_cells = num_partitions * CELLS
    offsets = lengths_to_offsets(num_cells)
    local_cell_ids = (shingles >> 32).view(np.int64) * np.repeat(num_cells, sizes) >> 32
    cell_ids = np.repeat(offsets[:-1], sizes) + local_cell_ids
    sums = np.zeros(offsets[-1], np.uint64)
    np.add.at(sums, cell_ids, shingles)

    def sum_combinations(per_cell: np.ndarray) -> np.ndarray:
        totals = [
            sum(per_cell[cell::CELLS] for cell in cells) for cells in _CELL_COMBINATIONS
        ]
        return np.stack(totals, axis=1).ravel()

    return sum_combinations(sums), sum_combinations(
        np.bincount(cell_ids, minlength=offsets[-1])
    )


def _select_top_signatures(
    weights: np.ndarray, counts: np.ndarray, top_k: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and slot of the `top_k` of each set's `counts` signatures, by weight.

    Ranking depends only on weight and slot, so it is consistent across sets sharing a signature.
    """
    set_index = np.repeat(np.arange(len(counts)), counts)
    slot = concat_ranges(np.zeros_like(counts), counts)
    ranked = np.sort(set_index << 40 | (255 - np.minimum(weights, 255)) << 32 | slot)
    selected = ranked[concat_ranges(lengths_to_offsets(counts)[:-1], top_k)]
    return selected >> 40, selected & 0xFFFFFFFF
