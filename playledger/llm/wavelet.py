"""A wavelet tree with vectorized range queries.

Each range is a column of a two-row array, holding its inclusive start and exclusive end.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playledger.llm.words import sizes_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = sizes_to_offsets(np.bitwise_count(self._words)).astype(np.int32)
        self.size = len(bits)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masked_words = self._words.take(word_indices) & _LOW_BIT_MASKS.take(
            positions & 63
        )
        return self._before.take(word_indices) + np.bitwise_count(masked_words)


class RangeSymbols(NamedTuple):
    """Distinct symbols per query range, each with its query index and range in the sorted sequence."""

    origins: np.ndarray
    symbols: np.ndarray
    ranges: np.ndarray


class WaveletTree:
    """A sequence of symbols below ``alphabet_size``, stored within two bits per symbol of its entropy.

    The tree is weight-balanced by symbol frequency, so frequent symbols have short paths and the
    leaves stay sorted (Mehlhorn, 1975). An internal node's id is the smallest symbol in its right
    subtree, and a leaf's id is the bitwise complement of its symbol.
    """

    def __init__(self, sequence: np.ndarray, alphabet_size: int):
        alphabet_size = max(alphabet_size, 2)
        offsets = sizes_to_offsets(np.bincount(sequence, minlength=alphabet_size))
        weights = offsets + np.arange(alphabet_size + 1) / alphabet_size
        doubled_midpoints = weights[:-1] + weights[1:]
        # Edge ``2 * node + bit`` points to a child. Edge 0 belongs to no node and points to the root.
        self._children = np.zeros(2 * alphabet_size, np.int64)
        self._depths = np.zeros(alphabet_size, np.int8)
        child_starts = np.zeros(2 * alphabet_size, np.int64)
        starts = np.zeros(alphabet_size, np.int64)
        edges, lows, highs = np.array([[0], [0], [alphabet_size]])
        levels, bit_offset = [], 0
        while True:
            is_leaf = highs - lows == 1
            self._children[edges[is_leaf]], child_starts[edges[is_leaf]] = (
                ~lows[is_leaf],
                offsets[lows[is_leaf]],
            )
            self._depths[lows[is_leaf]] = len(levels)
            if is_leaf.all():
                break
            edges = edges[~is_leaf]
            lows = lows[~is_leaf]
            highs = highs[~is_leaf]
            nodes = np.searchsorted(doubled_midpoints, weights[lows] + weights[highs])
            nodes = nodes.clip(lows + 1, highs - 1)
            starts[nodes] = (
                bit_offset + sizes_to_offsets(offsets[highs] - offsets[lows])[:-1]
            )
            self._children[edges], child_starts[edges] = nodes, starts[nodes]

            bit_deltas = np.zeros(alphabet_size + 1, np.int8)
            bit_deltas[nodes], bit_deltas[highs] = 1, -1
            sequence = sequence.compress((self._depths == 0).take(sequence))
            bits = bit_deltas.cumsum().astype(bool).take(sequence)
            levels.append(bits)
            bit_offset += len(bits)
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )
            edges = np.concatenate([2 * nodes, 2 * nodes + 1])
            lows = np.concatenate([lows, nodes])
            highs = np.concatenate([nodes, highs])

        self.bits = BitVector(np.concatenate(levels))
        ones = self.bits.ones_before(starts)
        self._shifts = child_starts - np.column_stack([starts - ones, ones]).ravel()

    def narrow(
        self,
        ranges: np.ndarray,
        symbols: np.ndarray,
        smaller_counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Map each symbol's occurrences in its query range to their range in the sorted sequence.

        If ``smaller_counts`` is given, add the number of smaller symbols in each range to it in place.
        """
        depths = self._depths.take(symbols)
        depth_order = np.argsort(-depths, kind="stable")
        symbols = symbols.take(depth_order)
        ranges = ranges.take(depth_order, axis=1)
        nodes = np.full(len(symbols), self._children[0])
        for n_active in len(symbols) - np.bincount(depths).cumsum()[:-1]:
            nodes = nodes[:n_active]
            positions = ranges[:, :n_active]
            go_right = symbols[:n_active] >= nodes
            ones = self.bits.ones_before(positions)
            zeros = positions - ones
            if smaller_counts is not None:
                smaller_counts[depth_order[:n_active]] += (
                    zeros[1] - zeros[0]
                ) * go_right
            edges = 2 * nodes + go_right
            positions[:] = zeros + (ones - zeros) * go_right + self._shifts.take(edges)
            nodes = self._children.take(edges)
        inverse_order = np.empty_like(depth_order)
        inverse_order[depth_order] = np.arange(len(inverse_order))
        return ranges.take(inverse_order, axis=1)

    def branches(self, ranges: np.ndarray) -> RangeSymbols:
        """Return the result of ``narrow`` for exactly the symbols that occur in each range."""
        query_indices = np.arange(ranges.shape[1])
        nodes = np.full(len(query_indices), self._children[0])
        results = [(query_indices[:0], nodes[:0], ranges[:, :0])]
        while len(query_indices):
            ones = self.bits.ones_before(ranges)
            edges = np.concatenate([2 * nodes, 2 * nodes + 1])
            query_indices = np.tile(query_indices, 2)
            ranges = np.hstack([ranges - ones, ones]) + self._shifts.take(edges)
            nodes, is_nonempty = self._children.take(edges), ranges[0] < ranges[1]
            leaves, internal = (
                np.flatnonzero(is_nonempty & mask) for mask in (nodes < 0, nodes > 0)
            )
            results.append(
                (query_indices[leaves], ~nodes[leaves], ranges.take(leaves, axis=1))
            )
            query_indices, nodes, ranges = (
                query_indices[internal],
                nodes[internal],
                ranges.take(internal, axis=1),
            )
        return RangeSymbols(*map(np.hstack, zip(*results)))
