"""FM-indexes over one shard's strings, for matching statistics and single-edit search.

Strings are stored in a ``RaggedArray`` of positive symbols; 0 is the terminating delimiter. A
pattern is represented by its suffix array range, and each search step is vectorized over patterns.
"""

from __future__ import annotations

import numpy as np

from playledger.llm.wavelet import WaveletTree
from playledger.llm.words import RaggedArray

DELIMITER = 0


def append_delimiters(strings: RaggedArray) -> RaggedArray:
    values = np.insert(strings.values.astype(np.int64), strings.bounds[1:], DELIMITER)
    return RaggedArray(values, strings.bounds + np.arange(len(strings.bounds)))


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a delimited text by prefix doubling, re-sorting only ties.

    Delimiters compare by position, so comparisons never cross a string boundary.
    """
    rows = np.arange(len(text))
    suffix_array = rows.copy()
    ranks = np.empty_like(rows)
    keys = np.where(text == DELIMITER, rows - len(text), text)
    prefix_length = 1
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[rows] = suffix_array[rows[sort_order]]
        is_boundary = np.concatenate([[True], np.diff(keys[sort_order]) != 0, [True]])
        ranks[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * len(text) + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def _full_ranges(size: int, count: int) -> np.ndarray:
    """Return ``count`` copies of the full suffix array range, which matches the empty pattern."""
    return np.repeat([[0], [size]], count, axis=1)


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, with 0 at both ends."""
    lcp = np.zeros(len(suffix_array) + 1, np.int32)
    rows = np.arange(1, len(suffix_array))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    while len(rows):
        symbols = text[left]
        matching = np.flatnonzero((symbols == text[right]) & (symbols != DELIMITER))
        rows = rows[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        lcp[rows] += 1
    return lcp


def _find_nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Return the index of each element's nearest smaller value in the direction of ``step``.

    Zeros map to the last index in that direction.
    """
    nearest = np.full(len(values), 0 if step < 0 else len(values) - 1, np.int32)
    rows = np.flatnonzero(values)
    nearest[rows] = rows + step
    while len(rows := rows[values[nearest[rows]] >= values[rows]]):
        nearest[rows] = nearest[nearest[rows]]
    return nearest


class _RangeMinimumTable:
    """Sparse table for range minimum queries over small integers."""

    def __init__(self, values: np.ndarray):
        self._table = np.zeros(
            (len(values).bit_length(), len(values) + 1), values.dtype
        )
        for level, minima in enumerate(self._table):
            minima[: len(values)] = values
            values = np.minimum(values[: -(2**level)], values[2**level :])

    def of(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum of each range. The result is undefined for an empty range."""
        sizes = np.maximum(ranges[1] - ranges[0], 1)
        levels = np.frexp(sizes)[1] - 1
        starts = levels * self._table.shape[1] + ranges[0]
        return self._table.take([starts, starts + sizes - (1 << levels)]).min(axis=0)


class TimestampedIndex:
    """FM-index for finding matches in strings with an earlier date.

    Requires at least one string and a non-negative date for each.
    """

    def __init__(self, strings: RaggedArray, dates: np.ndarray, alphabet_size: int):
        text = append_delimiters(strings)
        suffix_array = build_suffix_array(text.values)
        self._size = len(suffix_array)
        self._preceding = WaveletTree(text.values[suffix_array - 1], alphabet_size)
        self._common = _build_lcp_array(text.values, suffix_array)
        self._enclosing = np.stack(
            [_find_nearest_smaller(self._common, step) for step in (-1, 1)]
        )
        dates = dates.astype(np.min_scalar_type(dates.max()))
        self._earliest = _RangeMinimumTable(np.repeat(dates, text.sizes)[suffix_array])

    def matching_statistics(self, texts: RaggedArray, dates: np.ndarray) -> np.ndarray:
        """Return the longest match length in any earlier string from each position of ``texts``.

        Uses backward search. A match that cannot be extended is shortened to its parent LCP
        interval and retried (Ohlebusch et al., 2010).
        """
        statistics = np.zeros(len(texts.values), np.int32)
        rows = np.flatnonzero(texts.sizes)
        starts, cursors, dates = (
            texts.bounds[rows],
            texts.bounds[rows + 1] - 1,
            dates[rows],
        )
        ranges, lengths = _full_ranges(self._size, len(rows)), np.zeros(
            len(rows), np.int32
        )
        while len(cursors):
            extended = self._preceding.narrow(ranges, texts.values[cursors])
            can_extend = (extended[0] < extended[1]) & (
                self._earliest.of(extended) < dates
            )
            should_advance = can_extend | (lengths == 0)
            lcp = self._common.take(ranges)
            boundaries = np.where(lcp[0] > lcp[1], *ranges)
            ranges = np.where(
                can_extend, extended, self._enclosing.take(boundaries, axis=1)
            )
            statistics[cursors] = lengths = np.where(
                can_extend, lengths + 1, lcp.max(axis=0)
            )
            cursors -= should_advance
            if not (is_active := cursors >= starts).all():
                starts, cursors, dates, lengths, ranges = (
                    state.compress(is_active, axis=-1)
                    for state in (starts, cursors, dates, lengths, ranges)
                )
        return statistics


class _DirectionalIndex:
    """One half of a bidirectional index. Extends patterns opposite to its reading direction."""

    def __init__(self, strings: RaggedArray, alphabet_size: int):
        self.text = append_delimiters(strings)
        suffix_array = build_suffix_array(self.text.values)
        bwt = self.text.values[suffix_array - 1]
        self.tree = WaveletTree(bwt, alphabet_size)
        # A pattern delimited at both ends resolves to the sorted rank of the string it matches.
        self.sorted_strings = self.text.rows[suffix_array[bwt == DELIMITER]]


class BidirectionalIndex:
    """FM-index of distinct, non-empty strings that extends patterns at either end (Lam, 2009)."""

    def __init__(self, strings: RaggedArray, alphabet_size: int):
        reverse_offsets = np.repeat(
            strings.bounds[:-1] + strings.bounds[1:] - 1, strings.sizes
        )
        reversed_strings = RaggedArray(
            strings.values[reverse_offsets - np.arange(len(reverse_offsets))],
            strings.bounds,
        )
        self._directions = [
            _DirectionalIndex(side, alphabet_size)
            for side in (strings, reversed_strings)
        ]

    def one_edit_away(
        self, query_ids: np.ndarray, exact_lengths: np.ndarray, from_end: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the strings at edit distance 1 from the indexed strings given by ``query_ids``.

        The first ``exact_lengths`` symbols of each query (the last, if ``from_end``) must match
        exactly. Returns the position in ``query_ids`` and the matching string id, once per pair.
        """
        prefix_index, extension_index = self._directions[:: -1 if from_end else 1]
        cursors = prefix_index.text.bounds[query_ids] + exact_lengths
        ranges = _match_prefix(prefix_index, cursors, exact_lengths)
        candidates = _branch_on_edit(
            extension_index.tree, prefix_index.text.values, cursors, ranges
        )
        return _match_suffix(extension_index, prefix_index.text.values, *candidates)


def _match_prefix(
    index: _DirectionalIndex, cursors: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Match the prefix before each cursor and return its range in the opposite index."""
    text = index.text.values
    ranges = _full_ranges(len(text), len(cursors))
    reverse_starts = np.zeros(len(cursors), np.int64)
    for step in range(prefix_lengths.max(initial=0) + 1):
        rows = np.flatnonzero(prefix_lengths >= step)
        smaller_counts = reverse_starts[rows]
        symbols = text[cursors[rows] - step - 1]
        ranges[:, rows] = index.tree.narrow(
            ranges.take(rows, axis=1), symbols, smaller_counts
        )
        reverse_starts[rows] = smaller_counts
    return np.stack([reverse_starts, reverse_starts + ranges[1] - ranges[0]])


def _branch_on_edit(
    tree: WaveletTree, text: np.ndarray, cursors: np.ndarray, ranges: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, cursor and range of each edit where another string diverges."""
    query_indices = np.arange(len(cursors))
    candidates = [(query_indices[:0], cursors[:0], ranges[:, :0])]
    while len(query_indices):
        parent_rows, symbols, ranges = tree.branches(ranges)
        query_indices = query_indices[parent_rows]
        cursors = cursors[parent_rows]
        expected = text[cursors]
        lookahead = text.take(cursors + 1, mode="clip")
        is_insertion = (symbols != expected) & (symbols != DELIMITER)
        is_substitution = is_insertion & (expected != DELIMITER)
        is_deletion = (
            (symbols != expected) & (expected != DELIMITER) & (symbols == lookahead)
        )
        for offset, rows in enumerate(
            map(np.flatnonzero, (is_insertion, is_substitution, is_deletion))
        ):
            candidates.append(
                (query_indices[rows], cursors[rows] + offset, ranges.take(rows, axis=1))
            )
        # A range of size 1 contains only the query itself.
        rows = np.flatnonzero(
            (symbols == expected)
            & (expected != DELIMITER)
            & (ranges[1] - ranges[0] > 1)
        )
        query_indices = query_indices[rows]
        cursors = cursors[rows] + 1
        ranges = ranges.take(rows, axis=1)
    return tuple(map(np.hstack, zip(*candidates)))


def _match_suffix(
    index: _DirectionalIndex,
    text: np.ndarray,
    query_indices: np.ndarray,
    cursors: np.ndarray,
    ranges: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query index and string id of patterns that match exactly through the delimiter."""
    matches = [(query_indices[:0], cursors[:0])]
    while len(query_indices):
        # The suffixes that start with a delimiter have the lowest ranks.
        has_match = ranges[0] < ranges[1]
        is_complete = ranges[0] < len(index.sorted_strings)
        matches.append(
            (
                query_indices[has_match & is_complete],
                index.sorted_strings[ranges[0, has_match & is_complete]],
            )
        )
        rows = np.flatnonzero(has_match & ~is_complete)
        ranges = index.tree.narrow(ranges.take(rows, axis=1), text[cursors[rows]])
        query_indices = query_indices[rows]
        cursors = cursors[rows] + 1
    return tuple(map(np.concatenate, zip(*matches)))
