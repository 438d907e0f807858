"""Candidate filtering and verification of string pairs against an edit distance threshold."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playledger.llm.words import RaggedArray, code_points

# One edit removes at most two bigrams and adds at most two. For trigrams, it is three of each.
_PAIR_BITS_PER_EDIT = 4
_TRIPLE_BITS_PER_EDIT = 6
_TRIPLE_BITS = 2048
_CHAR_BUCKETS = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SKETCH_BATCH_SIZE = 256
_FILTER_BATCH_SIZE = 2048

# Minimum and maximum number of matrix columns the verifier processes between early-exit checks.
_LEAST_COLUMNS, _MOST_COLUMNS = 32, 255
_BAND_BYTES = 4096
_INITIAL_BAND_WIDTH = 511
_BAND_GROWTH_FACTOR = 8


class EditTolerance(NamedTuple):
    """A match threshold: the greater of ``edits`` and ``percent`` of the longer string's length."""

    edits: int
    percent: int = 0

    def allowed(self, longer_length: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.edits, longer_length * self.percent // 100)

    def reach(self, shorter_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance between a string of this length and any match."""
        return np.maximum(
            self.edits, shorter_length * self.percent // (100 - self.percent)
        )


def char_histograms(strings: pa.Array) -> pa.Array:
    """Return a bucketed code point histogram per string, with uint8 counts that wrap on overflow."""
    chars = code_points(strings)
    bins = chars.rows * _CHAR_BUCKETS + (chars.values & (_CHAR_BUCKETS - 1))
    counts = np.bincount(bins, minlength=len(strings) * _CHAR_BUCKETS).astype(np.uint8)
    buffers = [None, pa.py_buffer(counts)]
    return pa.Array.from_buffers(pa.binary(_CHAR_BUCKETS), len(strings), buffers).cast(
        pa.binary()
    )


def edit_distance_lower_bound(
    left: np.ndarray, right: np.ndarray, length_diffs: np.ndarray
) -> np.ndarray:
    """Return edit distance lower bounds from ``char_histograms`` rows and length differences.

    A substitution changes two counts by one. An insertion or deletion changes one count, and at
    least ``length_diffs`` of those are needed. Overflow can only shrink the difference between two
    counts, so the bound still holds.
    """
    count_diffs = np.abs((left - right).view(np.int8)).view(np.uint8)
    return (count_diffs.sum(axis=1, dtype=np.int32) + length_diffs) // 2


def _compute_sketches(strings: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit bigram parity sketch and a larger trigram bitmap for each string."""
    starts = strings.bounds[:-1]

    def extend_ngram_hashes(hashes: np.ndarray) -> np.ndarray:
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[starts] = 0
        return (prefix_hashes + strings.values) * _HASH_MULTIPLIER

    bigram_hashes = extend_ngram_hashes(strings.values * _HASH_MULTIPLIER)
    bigram_sketches = np.bitwise_xor.reduceat(
        np.uint64(1) << (bigram_hashes >> 26), starts
    )
    offsets = np.repeat(np.arange(len(strings)) * _TRIPLE_BITS, strings.sizes)
    trigram_bitmaps = np.zeros((len(strings), _TRIPLE_BITS), bool)
    trigram_bitmaps.ravel()[
        offsets + extend_ngram_hashes(bigram_hashes) // (2**32 // _TRIPLE_BITS)
    ] = True
    return bigram_sketches, np.packbits(trigram_bitmaps, axis=1).view(np.uint64)


def _sliding_window_view(values: np.ndarray, width: int) -> np.ndarray:
    """Return a sliding window view of ``width`` rows, without the setup overhead of NumPy's."""
    shape = (len(values) - width + 1, width, *values.shape[1:])
    return np.ndarray(
        shape, values.dtype, values, strides=values.strides[:1] + values.strides
    )


def _build_match_masks(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Return packed match masks, indexed by column and pair.

    Bit ``b`` is set if ``shorter[column] == longer[column + b]``.
    """
    shorter = np.ascontiguousarray(shorter.T)
    longer = np.ascontiguousarray(longer.T)
    shifted = _sliding_window_view(longer, len(shorter))
    packed = np.zeros((len(shifted) // 8, *shorter.shape), np.uint8)
    for bit in range(7, -1, -1):
        packed += packed
        packed += (shifted[bit::8] == shorter).view(np.uint8)
    return np.ascontiguousarray(packed.transpose(1, 2, 0))


def _advance_bands(
    match_masks: np.ndarray, deltas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the bit-parallel edit distance bands by a block of columns (Hyyrö, 2003).

    ``deltas`` holds the positive and negative vertical delta bit vectors (VP and VN in the paper).
    The bands of all pairs are packed into one integer, each with a guard bit that stops carries.
    Returns the updated deltas and the increase in the top cell of each band.
    """
    _, n_pairs, band_bytes = deltas.shape
    top_mask = int.from_bytes((1).to_bytes(band_bytes, "little") * n_pairs, "little")
    band_mask = (top_mask << 8 * band_bytes - 1) - top_mask
    vp, vn = (int.from_bytes(delta.tobytes(), "little") & band_mask for delta in deltas)
    top_d0_counts = 0
    for column in np.frombuffer(match_masks, f"V{n_pairs * band_bytes}").tolist():
        eq = int.from_bytes(column, "little")
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
        top_d0_counts += d0 & top_mask
        hp = vn | (band_mask ^ (d0 | vp))
        d0_shifted = (d0 >> 1) & band_mask
        vp, vn = (d0 & vp) | (band_mask ^ (d0_shifted | hp)), d0_shifted & hp
    state = b"".join(
        bits.to_bytes(n_pairs * band_bytes, "little")
        for bits in (vp, vn, top_d0_counts)
    )
    state = np.frombuffer(state, np.uint8).reshape(3, n_pairs, band_bytes)
    return state[:2], len(match_masks) - state[2, :, 0]


class EditDistanceMatcher:
    """Matches pairs of non-empty strings by edit distance. Pairs are given as index arrays."""

    def __init__(self, strings: pa.Array):
        char_batches, sketches = [], []
        for start in range(0, len(strings), _SKETCH_BATCH_SIZE):
            batch = code_points(strings[start : start + _SKETCH_BATCH_SIZE])
            sketches.append(_compute_sketches(batch))
            downcast_values = batch.values.astype(
                np.min_scalar_type(batch.values.max())
            )
            char_batches.append(RaggedArray(downcast_values, batch.bounds))
        self._pairs, self._triples = map(np.concatenate, zip(*sketches))
        chars = RaggedArray.stack(char_batches)
        self.lengths = chars.sizes
        padding = 2 * (self.lengths.max() + _MOST_COLUMNS)
        self._points = np.pad(chars.values, padding)
        self._starts = chars.bounds + padding

    def may_be_within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs that pass the length and sketch filters."""
        bigram_distances = np.bitwise_count(self._pairs[left] ^ self._pairs[right])
        length_ok = np.abs(self.lengths[left] - self.lengths[right]) <= max_edits
        candidates = np.flatnonzero(
            length_ok & (bigram_distances <= _PAIR_BITS_PER_EDIT * max_edits)
        )
        passed = []
        for batch in np.array_split(
            candidates, len(candidates) // _FILTER_BATCH_SIZE + 1
        ):
            diff_bits = self._triples.take(left[batch], axis=0) ^ self._triples.take(
                right[batch], axis=0
            )
            trigram_distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int16)
            passed.append(
                batch[trigram_distances <= _TRIPLE_BITS_PER_EDIT * max_edits[batch]]
            )
        return np.concatenate(passed)

    def within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair's Levenshtein distance in code points is at most ``max_edits``.

        Only a band of ``max_edits + 1`` diagonals is needed. For long strings, narrower bands are
        tried first.
        """
        swapped = self.lengths[left] > self.lengths[right]
        shorter = np.where(swapped, right, left)
        longer = np.where(swapped, left, right)
        length_diffs = self.lengths[longer] - self.lengths[shorter]
        is_match = self.lengths[longer] <= max_edits
        pending = np.flatnonzero(~is_match)
        edit_cap = _INITIAL_BAND_WIDTH - 1
        while len(pending):
            limits = np.minimum(max_edits, edit_cap)
            candidates = pending[length_diffs[pending] <= limits[pending]]
            band_sizes = (limits[candidates] + 9) // 8
            alignments = 1 << np.maximum(np.frexp(band_sizes)[1] - 2, 0)
            band_sizes = -(-band_sizes // alignments) * alignments
            for band_bytes in np.unique(band_sizes).tolist():
                bucket = candidates[band_sizes == band_bytes]
                for batch in np.array_split(
                    bucket, -(-len(bucket) // -(-_BAND_BYTES // band_bytes))
                ):
                    is_match[batch] = self._banded(
                        shorter[batch], longer[batch], limits[batch], band_bytes
                    )
            pending = pending[~is_match[pending] & (max_edits[pending] > edit_cap)]
            edit_cap = edit_cap * _BAND_GROWTH_FACTOR
        return is_match

    def _banded(
        self,
        shorter: np.ndarray,
        longer: np.ndarray,
        max_edits: np.ndarray,
        band_bytes: int,
    ) -> np.ndarray:
        """Run the ``within`` check at a fixed band size, stopping early for each decided pair."""
        length_diffs = self.lengths[longer] - self.lengths[shorter]
        upper_diagonals = (max_edits - length_diffs) // 2
        # Left-padding both strings with zeros preserves the distance and makes each pair end on a
        # step boundary.
        step = int(
            np.clip(self.lengths[shorter].min() // 5, _LEAST_COLUMNS, _MOST_COLUMNS)
        )
        padding = -self.lengths[shorter] % step
        vn, score_mask = (
            np.packbits(
                np.arange(8 * band_bytes) < n_bits[:, None], axis=1, bitorder="little"
            )
            for n_bits in (upper_diagonals, upper_diagonals + length_diffs)
        )
        deltas = np.stack([~vn, vn])
        top_cells = upper_diagonals
        is_match = np.zeros(len(max_edits), bool)
        active = np.arange(len(max_edits))
        column = 0
        while len(active):
            starts = column - padding[active]
            shorter_windows = self._windows(shorter[active], starts, step)
            longer_windows = self._windows(
                longer[active],
                starts - upper_diagonals[active],
                step + 8 * band_bytes - 1,
            )
            deltas, increments = _advance_bands(
                _build_match_masks(shorter_windows, longer_windows), deltas
            )
            top_cells = top_cells + increments
            column = column + step
            vp_counts, vn_counts = np.bitwise_count(deltas & score_mask[active]).sum(
                axis=2, dtype=int
            )
            within_limit = top_cells + vp_counts - vn_counts <= max_edits[active]
            at_end = starts + step >= self.lengths[shorter[active]]
            is_match[active[within_limit & at_end]] = True
            remaining = np.flatnonzero(within_limit & ~at_end)
            active = active[remaining]
            deltas = deltas.take(remaining, axis=1)
            top_cells = top_cells[remaining]
        return is_match

    def _windows(
        self, string_indices: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a code point window per string: zeros before its start, arbitrary past its end."""
        windows = _sliding_window_view(self._points, width)[
            self._starts[string_indices] + starts
        ]
        if starts.min() < 0:
            windows *= np.arange(width) >= -starts[:, None]
        return windows
