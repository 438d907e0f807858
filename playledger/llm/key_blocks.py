"""Find texts that share a key when there are too many keys to shuffle one row per key.

Keys are hash-partitioned into buckets and shuffled in binary blocks at about five bytes per key: 30
more hash bits, two flags and a delta-encoded owner id. Each task sorts and matches one bucket at a
time. To avoid skew, a hot key's entries are split off wherever they accumulate, and only one
flagged representative is forwarded to be matched with the remaining entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playledger.llm.candidates import build_candidate_groups
from playledger.llm.segments import SegmentKeys
from playledger.llm.tasks import map_partitions, slice_batches
from playledger.llm.words import as_list, sizes_to_offsets, run_start_mask
from playledger.operators.frames import union_all
from playledger.session import get_shuffle_partitions
from playledger.sources.scratch import ScratchSpace

KEYS_PER_BUCKET = 2**19

_SEGMENT = np.uint32(1)
_FREQUENT = np.uint32(2)
_FLAG_BITS = 2
_PACK_BATCH_SIZE = 2**20
_SAMPLE_STRIDE = 64
_HOT_KEY_SAMPLE_THRESHOLD = 8
_HOT_KEY_BUCKET_THRESHOLD = 64
_OVERFLOW_FACTOR = 4
_BUCKETS_PER_TASK = 4
_BLOCK_SCHEMA = (
    "bucket long, salt long, first_owner long, marks binary, steps array<binary>"
)
_MATCH_SCHEMA = "key long, owner long, is_frequent boolean"


class _KeyEntries(NamedTuple):
    marks: np.ndarray
    owners: np.ndarray


def _to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        *map(pa.py_buffer, ((bounds * values.itemsize).astype(np.int32), values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _encode_blocks(
    buckets: np.ndarray, entries: _KeyEntries, salt: int = 0
) -> pa.RecordBatch:
    """Encode one row per bucket. Owner deltas use byte planes, as their high bytes are mostly 0."""
    order = np.sort(buckets << 32 | np.arange(len(buckets)))
    buckets, order = order >> 32, order & 0xFFFFFFFF
    starts = np.flatnonzero(run_start_mask(buckets))
    owners = entries.owners.take(order)
    bounds = np.append(starts, len(order))
    deltas = np.diff(owners, prepend=0)
    deltas[starts] = 0
    byte_width = int(deltas.view(np.uint64).max()).bit_length() // 8 + 1
    planes = [
        _to_binary_array((deltas >> 8 * n).astype(np.uint8), bounds)
        for n in range(min(byte_width, 8))
    ]
    plane_indices = (
        np.arange(len(planes) * len(starts), dtype=np.int32).reshape(len(planes), -1).T
    )
    offsets = np.arange(0, plane_indices.size + 1, len(planes), dtype=np.int32)
    planes = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(planes).take(plane_indices.ravel())
    )
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "salt": np.full(len(starts), salt),
            "first_owner": owners[starts],
            "marks": _to_binary_array(entries.marks.take(order), bounds),
            "steps": planes,
        }
    )


def _entries(blocks: pa.RecordBatch) -> _KeyEntries:
    """Decode blocks produced by ``_encode_blocks`` into key entries."""
    key_buffers = as_list(blocks["marks"])
    sizes = np.fromiter(map(len, key_buffers), np.int64) // 4
    planes = blocks["steps"].flatten()
    byte_widths = blocks["steps"].value_lengths().to_numpy()
    deltas = np.zeros((sizes.sum(), 8), np.uint8)
    for n in range(byte_widths.max()):
        plane = b"".join(
            as_list(
                planes.take(sizes_to_offsets(byte_widths)[:-1][byte_widths > n] + n)
            )
        )
        deltas[:, n][np.repeat(byte_widths > n, sizes)] = np.frombuffer(plane, np.uint8)
    prefix_sums = np.cumsum(deltas.view("<i8"))
    base_offsets = (
        blocks["first_owner"].to_numpy() - prefix_sums[sizes_to_offsets(sizes)[:-1]]
    )
    return _KeyEntries(
        np.frombuffer(b"".join(key_buffers), np.uint32),
        prefix_sums + base_offsets.repeat(sizes),
    )


def pack_keys(keys: SegmentKeys, bucket_count: int) -> Iterator[pa.RecordBatch]:
    """Pack keys into blocks, salting the blocks of hot keys. ``keys.rows`` must hold owner ids."""
    buckets = ((keys.hashes >> 32) * np.uint64(bucket_count) >> 32).view(np.int64)
    tagged_hashes = keys.hashes.astype(np.uint32) << _FLAG_BITS | keys.is_segment
    owners = keys.rows
    sample = np.random.default_rng(0).choice(
        keys.hashes, len(tagged_hashes) // _SAMPLE_STRIDE
    )
    values, counts = np.unique(sample, return_counts=True)
    if len(values := values[counts >= _HOT_KEY_SAMPLE_THRESHOLD]):
        keep_mask = (
            values.take(np.searchsorted(values, keys.hashes), mode="clip")
            != keys.hashes
        )
        hot_rows = np.flatnonzero(~keep_mask)
        tagged_hashes[hot_rows] |= _FREQUENT
        yield _encode_blocks(
            buckets[hot_rows],
            _KeyEntries(tagged_hashes[hot_rows], owners[hot_rows]),
            salt=~owners[0],
        )
        keep_mask[hot_rows[np.unique(keys.hashes[hot_rows], return_index=True)[1]]] = (
            True
        )
        buckets = buckets[keep_mask]
        tagged_hashes = tagged_hashes[keep_mask]
        owners = owners[keep_mask]
    yield _encode_blocks(buckets, _KeyEntries(tagged_hashes, owners))


def _rebatch_keys(chunks: Iterable[SegmentKeys]) -> Iterator[SegmentKeys]:
    buffer = []
    for chunk in chunks:
        if sum(len(keys.rows) for keys in buffer) >= _PACK_BATCH_SIZE:
            yield SegmentKeys(*map(np.concatenate, zip(*buffer)))
            buffer = []
        buffer += [chunk] if len(chunk.rows) else []
    if buffer:
        yield SegmentKeys(*map(np.concatenate, zip(*buffer)))


def _matches(bucket: int, entries: _KeyEntries) -> pa.RecordBatch:
    """Return rows for the owners of a bucket's hot keys and shared segment keys.

    A shared segment key is identified by its minimum owner, whose own row is omitted.
    """
    positions = np.arange(len(entries.marks), dtype=np.uint64)
    packed = np.sort(entries.marks.astype(np.uint64) << 32 | positions)
    hashes = packed >> (32 + _FLAG_BITS)
    tagged_hashes = (packed >> 32).astype(np.uint32)
    is_run_start = run_start_mask(hashes)
    rows = np.flatnonzero(
        ~(is_run_start & np.roll(is_run_start, -1)) | (tagged_hashes & _FREQUENT > 0)
    )
    owners = entries.owners.take(packed[rows].astype(np.uint32))
    tagged_hashes = tagged_hashes[rows]
    starts = np.flatnonzero(is_run_start[rows])
    key_indices = np.cumsum(is_run_start[rows]) - 1
    flags = np.bitwise_or.reduceat(tagged_hashes, starts)[key_indices]
    min_owners = np.minimum.reduceat(owners, starts)[key_indices]
    is_hot = flags & _FREQUENT > 0
    key_ids = np.where(is_hot, bucket << 32 | hashes[rows].view(np.int64), min_owners)
    candidates = pa.record_batch(
        {"key": key_ids, "owner": owners, "is_frequent": is_hot}
    )
    is_match = is_hot | ((flags & _SEGMENT > 0) & (owners > min_owners))
    return candidates.filter(is_match & run_start_mask(key_indices, owners))


def _split_hot_keys(entries: _KeyEntries) -> tuple[_KeyEntries, _KeyEntries]:
    """Split entries into hot keys and the rest, which retain one representative per hot key."""
    _, first_indices, key_indices, counts = np.unique_all(entries.marks >> _FLAG_BITS)
    is_hot = counts[key_indices] >= _HOT_KEY_BUCKET_THRESHOLD
    tagged_hashes = entries.marks | is_hot * _FREQUENT
    keep_mask = ~is_hot
    keep_mask[first_indices] = True
    return tuple(
        _KeyEntries(tagged_hashes[mask], entries.owners[mask])
        for mask in (is_hot, keep_mask)
    )


def match(
    batches: Iterable[pa.RecordBatch], bucket_keys: int = KEYS_PER_BUCKET
) -> Iterator[pa.RecordBatch]:
    """Yield matches from blocks sorted by bucket, flushing hot keys early in oversized buckets."""

    def iter_bucket_chunks() -> Iterator[tuple[int, _KeyEntries]]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(buckets)), len(buckets)]
            ):
                yield int(buckets[start]), _entries(batch[start:end])

    for bucket, chunks in groupby(iter_bucket_chunks(), itemgetter(0)):
        buffer, keys_since_flush = [], 0
        for _, entries in chunks:
            buffer.append(entries)
            if (
                keys_since_flush := keys_since_flush + len(entries.marks)
            ) > _OVERFLOW_FACTOR * bucket_keys:
                hot_entries, remaining = _split_hot_keys(
                    _KeyEntries(*map(np.concatenate, zip(*buffer)))
                )
                yield _matches(bucket, hot_entries)
                buffer, keys_since_flush = [remaining], 0
        yield _matches(bucket, _KeyEntries(*map(np.concatenate, zip(*buffer))))


def groups_by_shared_segments(
    texts: DataFrame,
    make_keys: Callable[[pa.RecordBatch], SegmentKeys],
    expected_keys: int,
    scratch: ScratchSpace,
    turns: int = 1,
) -> DataFrame:
    """Return candidate groups that join all owners of a key that is a segment of at least one.

    ``make_keys`` returns the keys for a batch of ``texts``, with owner ids in the ``rows`` field.
    Owner ids that increase by small deltas compress best. ``expected_keys`` only sets the bucket
    count. ``turns`` is the number of passes; each regenerates the keys and shuffles one subset.
    """
    min_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(scratch.spark)
    bucket_count = max(expected_keys // (turns * KEYS_PER_BUCKET), min_buckets)

    def run_pass(pass_index: int) -> DataFrame:
        def filter_keys(keys: SegmentKeys) -> SegmentKeys:
            in_pass = (
                (keys.hashes >> 32) % turns == pass_index if turns > 1 else slice(None)
            )
            return SegmentKeys(*(column[in_pass] for column in keys))

        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys in _rebatch_keys(
                map(filter_keys, map(make_keys, slice_batches(batches)))
            ):
                yield from pack_keys(keys, bucket_count)

        blocks = map_partitions(texts, pack_partition, _BLOCK_SCHEMA).repartition(
            "bucket", "salt"
        )
        matches = map_partitions(
            blocks.sortWithinPartitions("bucket"), match, _MATCH_SCHEMA
        )
        return scratch.materialize(matches.repartition("owner").distinct())

    matches = union_all(map(run_pass, range(turns)))
    labeled = matches.where("NOT is_frequent").selectExpr(
        "key AS label", "owner", "true AS is_core"
    )
    hot_matches = matches.where("is_frequent").selectExpr(
        "key", "owner", "true AS is_core"
    )
    return (
        labeled.union(labeled.withColumn("owner", labeled.label))
        .union(build_candidate_groups(hot_matches))
        .distinct()
    )
