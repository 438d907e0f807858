"""Blocking keys for edit-distance joins: strings within the tolerance always share a key.

A string that allows k edits is split into k + 1 segments, so any similar string contains at least
one of them unchanged (Li et al., 2011). Each string indexes its own segments and probes with the
substrings that could match a segment of another string.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playledger.llm.edit_distance import EditTolerance
from playledger.llm.words import (
    RollingHash,
    RaggedArray,
    sizes_to_offsets,
    code_points,
    concat_ranges,
    mix64,
    run_start_mask,
    sliding_minima,
)

# These settings trade the number of keys against false positives. None of them affects recall.
# A length band's width is roughly its minimum length divided by this value.
_BAND_GROWTH_DIVISOR = 7
# Approximate number of indexes per string end in each band. Adjacent segments share an index.
_INDEXES_PER_END = 8
# Substrings at least this wide are keyed by a slice that starts at one of their first few offsets.
_SAMPLED_WIDTH = 15
_STRIDE = 4
_SAMPLING_WINDOW = 3 * _STRIDE
_ORDER_BITS = 11


class SegmentKeys(NamedTuple):
    """Parallel arrays of each key's row index, 64-bit hash and segment (vs. probe-only) flag."""

    rows: np.ndarray
    hashes: np.ndarray
    is_segment: np.ndarray


@cache
def _length_bands(tolerance: EditTolerance) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's minimum length and a segment width that fits all of its strings."""
    starts = [2 * tolerance.edits + 1]
    while starts[-1] < 2**32:
        starts.append(starts[-1] + starts[-1] // _BAND_GROWTH_DIVISOR + 1)
    # The width is smallest where the edit limit increases, which happens within 100 characters.
    lengths = (
        np.arange(start, min(end, start + 101)) for start, end in pairwise(starts)
    )
    return np.array(starts), np.array(
        [(n // (tolerance.allowed(n) + 1)).min() for n in lengths]
    )


class _SegmentLayout(NamedTuple):
    """Each segment's expected start offset, with the first and last start offsets to probe."""

    rows: np.ndarray
    indexes: np.ndarray
    widths: np.ndarray
    starts: np.ndarray
    is_own: np.ndarray
    opens_index: np.ndarray


def _compute_segment_layout(
    lengths: np.ndarray, tolerance: EditTolerance
) -> _SegmentLayout:
    """Lay out segments for each string's own length band and any band a longer match can be in.

    Segments are placed from both ends inwards. Regardless of the two lengths, a similar string then
    contains one of them, shifted by at most the number of segments between it and its end.
    """
    band_starts, band_widths = _length_bands(tolerance)
    max_lengths = lengths + tolerance.reach(lengths)
    own_bands, last_bands = (
        np.searchsorted(band_starts, [lengths, max_lengths], side="right") - 1
    )
    band_rows = np.repeat(np.arange(len(lengths)), last_bands - own_bands + 1)
    bands = concat_ranges(own_bands, last_bands - own_bands + 1)
    counts = (
        tolerance.allowed(
            np.minimum(max_lengths[band_rows], band_starts[bands + 1] - 1)
        )
        + 1
    )
    own_counts = (tolerance.allowed(lengths[band_rows]) + 1) * (
        bands == own_bands[band_rows]
    )
    group_sizes = 1 + tolerance.allowed(band_starts[bands]) // (2 * _INDEXES_PER_END)
    columns = [
        band_rows,
        lengths[band_rows],
        bands,
        band_widths[bands],
        own_counts,
        group_sizes,
        counts,
    ]
    segment_ids = concat_ranges(np.zeros_like(counts), counts).astype(np.int32)
    rows, lengths, bands, widths, own_counts, group_sizes, counts = np.repeat(
        np.array(columns, np.int32), counts, axis=1
    )

    from_end = 2 * segment_ids >= counts
    depths = np.minimum(segment_ids, counts - 1 - segment_ids)
    starts = np.where(from_end, lengths - (depths + 1) * widths, depths * widths)
    indexes = bands << 8 | depths // group_sizes << 1 | from_end
    # Within an index, each position only needs to be probed for the nearest segment.
    is_index_start = run_start_mask(rows, indexes)
    lows = starts - np.where(is_index_start, depths, np.minimum(depths, widths // 2))
    highs = starts + np.where(
        np.roll(is_index_start, -1), depths, np.minimum(depths, widths // 2)
    )
    positions = np.clip([lows, starts, highs], 0, lengths - widths)
    return _SegmentLayout(
        rows,
        indexes,
        widths,
        positions,
        2 * depths + from_end < own_counts,
        is_index_start,
    )


def _code_point_low_bytes(texts: pa.Array) -> RaggedArray:
    """Return the last UTF-8 byte of each code point, with zero padding after the final text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    padded = np.pad(np.frombuffer(data, np.uint8)[start:end], (0, 256))
    is_last = (padded[1:] & 0xC0) != 0x80
    return RaggedArray(
        padded[:-1][is_last], sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    )


def _sliding_uint_view(data: np.ndarray, itemsize: int) -> np.ndarray:
    return np.ndarray(len(data) - itemsize + 1, f"<u{itemsize}", data, strides=1)


def _sample_positions(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled positions and, for each substring start, the index of its sample.

    The sample depends only on the substring's characters, and adjacent substrings usually share
    it (mod-sampling; Groot Koerkamp and Pibiri, 2024).
    """
    hashes = (_sliding_uint_view(data, 4) * np.uint32(0x9E3779B1)) >> (32 - _ORDER_BITS)
    position_bits = len(hashes).bit_length()
    positions = np.arange(
        len(hashes), dtype=np.min_scalar_type(2 ** (position_bits + _ORDER_BITS) - 1)
    )
    minima = sliding_minima(
        hashes.astype(positions.dtype, copy=False) << position_bits | positions,
        _SAMPLING_WINDOW,
    )
    offsets = (minima - positions[: len(minima)]).astype(np.uint8)
    offsets -= offsets // _STRIDE * _STRIDE
    is_new = np.append(True, offsets[1:] + 1 != offsets[:-1])
    run_starts = np.flatnonzero(is_new)
    return run_starts + offsets[run_starts], np.cumsum(is_new, dtype=np.int32) - 1


def segment_keys(texts: pa.Array, tolerance: EditTolerance) -> SegmentKeys:
    """Generate segment and probe keys for each text.

    Any two texts within ``tolerance`` share a hash that is a segment key of at least one of them.
    Texts must not be null or very short.
    """
    low_bytes = _code_point_low_bytes(texts)
    layout = _compute_segment_layout(low_bytes.sizes, tolerance)
    sample_starts, sample_ids = _sample_positions(low_bytes.values)
    positions = layout.starts + low_bytes.bounds[layout.rows]
    is_sampled = layout.widths >= _SAMPLED_WIDTH
    lows, anchors, highs = np.where(is_sampled, sample_ids.take(positions), positions)
    lows = np.where(
        layout.opens_index, lows, np.clip(np.roll(highs, 1) + 1, lows, anchors)
    )
    counts = highs - lows + 1
    probes = concat_ranges(lows, counts)
    starts = np.where(
        np.repeat(is_sampled, counts), sample_starts.take(probes, mode="clip"), probes
    )
    is_segment = np.zeros(len(starts), bool)
    is_segment[sizes_to_offsets(counts)[:-1] + anchors - lows] = layout.is_own

    # Hash only the first and last eight characters of each substring.
    sizes = layout.widths - is_sampled * (_STRIDE - 1)
    words = _sliding_uint_view(low_bytes.values, 8)
    unused_bits = np.repeat((8 * np.maximum(8 - sizes, 0)).astype(np.uint8), counts)
    prefixes = words[starts] << unused_bits >> unused_bits
    suffixes = (
        words[starts + np.repeat(np.maximum(sizes - 8, 0), counts)] << unused_bits
    )
    salts = np.repeat(mix64(layout.indexes.astype(np.uint64)), counts)
    return SegmentKeys(
        np.repeat(layout.rows, counts),
        mix64(mix64(prefixes ^ salts) ^ suffixes),
        is_segment,
    )


def _rarest_segment_keys(
    chars: RaggedArray, tolerance: EditTolerance, width: int
) -> tuple[SegmentKeys, np.ndarray]:
    """Return keys of ``width`` and the batch frequency of each text's commonest chosen segment."""
    counts = chars.sizes - width + 1
    chunk_counts = chars.sizes // width
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(chars.bounds[:-1], counts)
    hashes = RollingHash(chars.values).of(starts, starts + width)
    _, hash_ids, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    aligned = np.flatnonzero((starts - chars.bounds[rows]) % width == 0)
    rarest_first = aligned[np.lexsort((frequencies[hash_ids[aligned]], rows[aligned]))]
    offsets = sizes_to_offsets(chunk_counts)[:-1]
    n_segments = tolerance.reach(chars.sizes) + 1
    is_segment = np.zeros(len(rows), bool)
    is_segment[rarest_first[concat_ranges(offsets, n_segments)]] = True
    return (
        SegmentKeys(rows, hashes, is_segment),
        frequencies[hash_ids[rarest_first[offsets + n_segments - 1]]],
    )


def rare_segment_keys(
    texts: pa.Array, tolerance: EditTolerance, width: int
) -> SegmentKeys:
    """Like ``segment_keys``, but use narrower segments and index only each text's rarest ones.

    Frequencies are computed within ``texts``; the selection does not affect recall. Each text must
    be long enough for the required number of segments.
    """
    return _rarest_segment_keys(code_points(texts), tolerance, width)[0]


def choose_segment_width(texts: pa.Array, tolerance: EditTolerance, widest: int) -> int:
    """Return the width, up to ``widest``, that minimises segment collisions among ``texts``."""
    chars = code_points(texts)

    def score_collisions(width: int) -> float:
        return np.maximum(_rarest_segment_keys(chars, tolerance, width)[1], 2).mean()

    return min(range(widest, 0, -1), key=score_collisions)
