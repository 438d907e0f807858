"""Pack tokenised documents into fixed-length training sequences without unnecessary splits.

Uses sum-of-squares bin packing (Csirik et al., 2006): with ``N(g)`` open sequences that have a gap
of ``g`` tokens left, each piece is placed to minimise the sum of all ``N(g)**2``. This keeps many
different gap sizes available, so later pieces are likely to find an exact fit.

A sequence is opened only if no gap is large enough. The algorithm would otherwise open sequences
just to diversify the gaps, using 50% more for a few thousand documents of equal length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from playledger.llm.columns import columns_except
from playledger.llm.tasks import map_partitions, map_text_slices
from playledger.llm.vocabularies import Vocabulary, broadcast_vocabulary
from playledger.llm.words import sizes_to_offsets

SEQUENCE_TOKENS = 4096
# A shard fills thousands of sequences, so the waste in its last, partial one is negligible.
DOCUMENTS_PER_SHARD = 16_384

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _split_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, end_id: int, capacity: int
) -> pa.RecordBatch:
    tokens = vocabulary.encode_texts(batch["text"])
    token_ids = np.insert(tokens.values, tokens.bounds[1:], end_id).astype("<u4")
    doc_lengths = tokens.sizes + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    piece_lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(4 * sizes_to_offsets(piece_lengths)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )


def tokenize_and_split(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split documents over ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (the token offset within the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing
    only ``end_id``. Rows are processed independently, so duplicates and null ids are preserved.
    Other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    vocab_broadcast = broadcast_vocabulary(documents.sparkSession, tokenizer)
    return map_text_slices(
        texts,
        lambda batch: _split_batch(
            batch, vocab_broadcast.value.vocabulary, end_id, capacity
        ),
        _PIECE_SCHEMA,
    )


class OpenSequences:
    """Tracks the partially filled sequences of one shard by gap (remaining capacity)."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._by_gap: dict[int, list[int]] = defaultdict(list)
        self.opened = 0

    def _best_gap(self, length: int) -> int | None:
        """Return the gap that minimises the sum of squares, breaking ties by tightest fit."""
        counts = self._counts
        (remainders,) = (counts[length:] > 0).nonzero()
        if not len(remainders):
            return None
        # The old gap's count decreases and the new gap's increases, unless the sequence is full.
        cost_delta = 2 * (counts[remainders] - counts[remainders + length]) + (
            remainders > 0
        )
        return length + int(remainders[cost_delta.argmin()])

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece its sequence and offset, opening a new sequence only if no gap fits."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece needs 1 to {self._capacity} tokens, not {length}"
            )
        gap = self._best_gap(length)
        if gap is None:
            sequence, gap = self.opened, self._capacity
            self.opened += 1
        else:
            sequence = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._by_gap[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self._capacity - gap


def _pack_shards(
    batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack pieces grouped by shard. The input ``sequence_id`` is the shard's base id."""
    current_shard, sequences = None, None
    for batch in batches:
        base_ids = batch["sequence_id"].to_numpy()
        placements = []
        for shard, length in zip(
            base_ids.tolist(), batch["length"].to_numpy().tolist()
        ):
            if shard != current_shard:
                current_shard = shard
                sequences = OpenSequences(capacity)
            placements.append(sequences.place(length))
        local_ids, offsets = np.array(placements, np.int64).T
        yield (
            batch.drop_columns("sequence_id")
            .append_column("sequence_id", pa.array(base_ids + local_ids))
            .append_column("offset", pa.array(offsets))
        )


def compute_shard_count(
    documents: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of shards to use when packing ``documents``."""
    return max(1, ceil(documents.count() / documents_per_shard))


def pack_pieces(
    pieces: DataFrame, shards: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows of ``doc_id``, ``piece``, ``length``.

    Pieces are hash-partitioned into ``shards`` and packed longest first within each shard, with
    ties broken by id and piece. This takes one shuffle and is deterministic across task retries.
    Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Empty input gives an empty result.
    """
    passthrough_columns = columns_except(pieces, ("sequence_id", "offset"))
    row_hash = xxhash64(*passthrough_columns)
    shard = pmod(row_hash, lit(shards))
    partitioned = (
        pieces.select(*passthrough_columns, shiftleft(shard, 32).alias("sequence_id"))
        .repartition("sequence_id")
        .sortWithinPartitions(
            "sequence_id", desc("length"), "doc_id", "piece", row_hash
        )
    )
    schema = StructType([*partitioned.schema]).add("offset", "long")
    return map_partitions(partitioned, partial(_pack_shards, capacity=capacity), schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )
