"""Word shingle sets, and signatures that sets meeting a Jaccard threshold always share."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playledger.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    mix64,
    split_words,
    hash_strings,
)

_MAX_SET_SIZE = 2**31
_MIN_BAND_GROWTH = Fraction(11, 10)
# Extra parts as a fraction of the required minimum. They make similar sets share more signatures.
_EXTRA_PARTS_RATIO = 0.15


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lower-cased first. A text shorter than ``width`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    words, vocabulary = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(vocabulary)[words.values]
    words_left = np.repeat(words.bounds[1:], words.sizes) - np.arange(len(hashes))
    shingles = hashes.copy()
    for step in range(1, width):
        shingles = mix64(shingles)
        shingles[:-step] += hashes[step:] * (words_left[:-step] > step)
    is_complete = words_left >= np.repeat(np.minimum(words.sizes, width), words.sizes)
    sets = RaggedArray(mix64(shingles), words.bounds).where(is_complete)
    for start, end in pairwise(sets.bounds.tolist()):
        sets.values[start:end].sort()
    is_first_occurrence = np.ones(len(sets.values), bool)
    is_first_occurrence[1:] = sets.values[1:] != sets.values[:-1]
    is_first_occurrence[sets.bounds[:-1][sets.sizes > 0]] = True
    return sets.where(is_first_occurrence)


class PartEnum:
    """The two-level signature scheme of Arasu, Ganti and Kaushik (2006) for a Jaccard threshold.

    Sets are bucketed into size bands so that similar sets fall in the same or adjacent bands. A
    pair is matched in the band of its smaller set, where it differs in at most ``k`` shingles. Each
    band partitions the hash range into more than ``k / 2`` parts, and each part into a few cells.
    By the pigeonhole principle, some part has at most one difference, so the sets differ in at most
    one of its cells. Each set therefore emits a signature for every leave-one-out subset of each
    part's cells.

    ``certain[band]`` is the minimum number of signatures that a similar pair shares.
    """

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        max_sizes = [0]
        while max_sizes[-1] < _MAX_SET_SIZE:
            max_sizes.append(
                floor((max_sizes[-1] + 1) * max(1 / threshold, _MIN_BAND_GROWTH))
            )
        self._tops = np.array(max_sizes[1:])
        max_diffs = np.array(
            [floor(size * (1 - threshold) / threshold) for size in max_sizes[1:]]
        )
        self._parts = np.array(
            [
                ceil((k * (1 + _EXTRA_PARTS_RATIO) + min(k + 1, 3)) / 2)
                for k in max_diffs
            ]
        )
        # More cells make signatures more selective. Small sets need this, and it is cheap for them.
        self._cells = np.select([max_diffs < 16, max_diffs < 48], [4, 3], 2)
        # One difference in a part changes all but one of its signatures; two can change them all.
        changed_parts = np.minimum(max_diffs, self._parts)
        self.certain = (
            self._parts * self._cells
            - changed_parts * (self._cells - 1)
            - (max_diffs - changed_parts)
        )

    def signatures(
        self, sets: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices, signatures and bands.

        Each set gets signatures for its own band, and for the band below if a match could be there.
        """
        sizes = sets.sizes
        own_bands = np.searchsorted(self._tops, sizes)
        min_match_sizes = -(
            -sizes * self._threshold.numerator // self._threshold.denominator
        )
        min_bands = np.searchsorted(self._tops, min_match_sizes)
        results = self._sign(sets, own_bands, sizes > 0), self._sign(
            sets, min_bands, min_bands < own_bands
        )
        return tuple(np.concatenate(arrays) for arrays in zip(*results))

    def _sign(
        self, sets: RaggedArray, bands: np.ndarray, row_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sets = sets.where(np.repeat(row_mask, sets.sizes))
        n_cells = self._parts[bands] * self._cells[bands] * row_mask
        offsets = sizes_to_offsets(n_cells)
        rows = np.repeat(np.arange(len(sets)), n_cells)
        positions = np.arange(len(rows)) - offsets[rows]

        # Sum the hashes per cell, so that leaving a cell out of a part is a single subtraction.
        high_bits = (sets.values >> np.uint64(33)).astype(np.int64)
        cell_ids = np.repeat(offsets[:-1], sets.sizes) + (
            high_bits * np.repeat(n_cells, sets.sizes) >> 31
        )
        cell_sums = np.zeros(len(rows), np.uint64)
        np.add.at(cell_sums, cell_ids, sets.values)
        is_part_start = positions % self._cells[bands][rows] == 0
        part_sums = np.add.reduceat(cell_sums, np.flatnonzero(is_part_start))[
            np.cumsum(is_part_start) - 1
        ]
        salts = mix64(((bands[rows] << 40) + positions + 1).astype(np.uint64))
        return rows, mix64(part_sums - cell_sums + salts), bands[rows]
