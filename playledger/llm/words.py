"""Tokenize text batches into flat, dictionary-encoded arrays to process each distinct word once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, then the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows of numbers, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """Row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``amounts``, which has one entry per value."""
        totals = np.zeros(len(self), np.result_type(amounts, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            amounts, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], sizes_to_offsets(self.sums(mask)))

    def take(self, indices: np.ndarray) -> RaggedArray:
        lists = pa.LargeListArray.from_arrays(self.bounds, self.values).take(indices)
        return RaggedArray(lists.values.to_numpy(), lists.offsets.to_numpy())

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the elements of ``lookup[value]``."""
        lists = lookup.take(self.values)
        return RaggedArray(lists.values, lists.bounds[self.bounds])

    @staticmethod
    def stack(arrays: Sequence[RaggedArray]) -> RaggedArray:
        values, sizes = zip(*((array.values, array.sizes) for array in arrays))
        return RaggedArray(
            np.concatenate(values), sizes_to_offsets(np.concatenate(sizes))
        )


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Return each text's words as vocabulary indices, along with the vocabulary.

    Splits on ASCII whitespace. Null texts yield no words.
    """
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    words = RaggedArray(
        encoded.indices.to_numpy(), sizes_to_offsets(tokens.value_lengths().to_numpy())
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_id = pc.index(encoded.dictionary, "").as_py()
    return (
        words.where(words.values != empty_id) if empty_id >= 0 else words
    ), encoded.dictionary


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def code_points(strings: pa.Array) -> RaggedArray:
    points = np.frombuffer("".join(as_list(strings)).encode("utf-32-le"), "<u4")
    return RaggedArray(points, sizes_to_offsets(pc.utf8_length(strings).to_numpy()))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = as_list(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(strings))


class RollingHash:
    """Position-independent polynomial hash of any range of an unsigned integer array."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = (
            np.cumprod(np.full(len(values) + 1, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while step := min(covered, window_size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
