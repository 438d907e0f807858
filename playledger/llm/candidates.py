"""Filter-and-verify framework for similarity joins.

A join assigns each text 64-bit *blocking keys*, such that similar texts are guaranteed to share
one. A text is identified by its ``owner``, an id shared by exact duplicates (a content hash by
default). A hash collision only causes two texts to also be compared with each other's candidates.

Candidate pairs are never materialized. Texts that share keys form groups, and tasks compare group
members in small blocks and return only the results. This resolves small groups and near-duplicate
clusters in linear time. A large group of texts that only share a template is regrouped using keys
that ignore the common content. Any remaining members are compared with a block nested-loop join.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, least, lit, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from playledger.llm.tasks import map_partitions, map_text_slices, slice_batches
from playledger.llm.words import as_list
from playledger.operators.frames import union_all
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.sources.scratch import ScratchSpace

BLOCK_BYTES = 2 * 2**20
BLOCK_TEXTS = 128
# Cross-block comparison replicates each block many times, so fewer, larger blocks are cheaper.
_GROWTH_FACTOR = 8

# Key state within a slice: not known to be shared, or shared by several of its texts. For a shared
# key, one witness row is partitioned by key to match other slices. The remaining rows need not be
# co-located, so they are partitioned by owner to avoid skew from hot keys.
_UNSEEN, _WITNESS, _SETTLED = range(3)

KeyGenerator = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _flag_adjacent_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks for sorted keys: equal to the previous key, and equal to the next key."""
    equals_prev, equals_next = np.zeros((2, len(keys)), bool)
    equals_prev[1:] = equals_next[:-1] = keys[1:] == keys[:-1]
    return equals_prev, equals_next


def _build_key_batch(batch: pa.RecordBatch, make_keys: KeyGenerator) -> pa.RecordBatch:
    batch = batch.take(
        np.sort(np.unique(batch["variant"].to_numpy(), return_index=True)[1])
    )
    row_indices, keys, tags = make_keys(batch)
    order = np.argsort(keys)
    equals_prev, equals_next = _flag_adjacent_duplicates(keys[order])
    state = np.empty(len(keys), np.int8)
    state[order] = np.where(
        equals_prev, _SETTLED, np.where(equals_next, _WITNESS, _UNSEEN)
    )
    columns = [
        keys.view(np.int64),
        batch["owner"].take(row_indices),
        tags.astype(np.int32),
        state,
    ]
    return pa.record_batch(columns, ["key", "owner", "tag", "state"])


def _filter_shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rows whose key is shared with another owner. Input must be sorted by key."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        keys, owners, tags, states = (column.to_numpy() for column in batch.columns)
        is_run_start = ~_flag_adjacent_duplicates(keys)[0]
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        is_known_shared = (states > _UNSEEN) | (owners != owners[run_starts][run_ids])
        shared_idx = np.flatnonzero(
            np.logical_or.reduceat(is_known_shared, run_starts)[run_ids]
        )
        shared_idx = shared_idx[np.lexsort((owners[shared_idx], run_ids[shared_idx]))]
        is_duplicate = (
            _flag_adjacent_duplicates(run_ids[shared_idx])[0]
            & _flag_adjacent_duplicates(owners[shared_idx])[0]
        )
        is_duplicate &= _flag_adjacent_duplicates(tags[shared_idx])[0]
        yield batch.drop_columns("state").take(shared_idx[~is_duplicate])
        # The last key may continue in the next batch. Two rows are enough to carry over its state.
        carryover = [
            batch.take(
                [
                    run_starts[-1],
                    run_starts[-1] + is_known_shared[run_starts[-1] :].argmax(),
                ]
            )
        ]


def find_shared_keys(texts: DataFrame, make_keys: KeyGenerator) -> DataFrame:
    """Return ``key``, ``owner`` and ``tag`` for all keys shared by different texts.

    ``make_keys`` takes a batch of ``texts`` and returns three arrays: row indices, keys and small
    tags. Most keys are unique to one text and are dropped after this single shuffle. The result
    may contain duplicate rows.
    """
    other_columns = [column for column in texts.columns if column != "text"]
    with_owner = (
        texts
        if "owner" in other_columns
        else texts.withColumn("owner", xxhash64("text"))
    )
    with_owner = with_owner.withColumn("variant", xxhash64("owner", *other_columns))
    schema = "key long, owner long, tag int"
    keys = map_text_slices(
        with_owner,
        partial(_build_key_batch, make_keys=make_keys),
        f"{schema}, state byte",
    )
    partition_key = when(col("state") == _SETTLED, col("owner")).otherwise(col("key"))
    sorted_keys = keys.repartition(partition_key).sortWithinPartitions("key")
    return map_partitions(sorted_keys, _filter_shared_keys, schema)


def get_distinct_texts(
    members: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each distinct text in any group, with its ``owner``, ``bytes`` and lowest ``doc_id``.

    The lowest id is aggregated without the text column and included in the join key, so duplicate
    texts never concentrate in one partition.
    """
    hash_columns = {"owner": xxhash64("text"), "checksum": crc32("text")}
    hashed_texts = texts.withColumns(hash_columns)
    min_ids = hashed_texts.groupBy(*hash_columns).agg(expr("min(doc_id) AS doc_id"))
    member_ids = scratch.materialize(min_ids.join(members, "owner", "left_semi"))
    member_texts = hashed_texts.join(
        broadcast_if_small(member_ids), member_ids.columns, "left_semi"
    )
    return member_texts.selectExpr(
        "owner", "text", "octet_length(text) AS bytes", "doc_id"
    ).distinct()


def _block_count_sql(block_texts: int, condition: str = "true") -> str:
    """Build a SQL aggregate counting the blocks needed for members that match ``condition``."""
    effective_bytes = (
        f"IF({condition}, greatest(bytes, {BLOCK_BYTES // block_texts}), 0)"
    )
    return f"ceil(sum({effective_bytes}) / {BLOCK_BYTES})"


class GroupComparator(ABC):
    """Compares group members. Instances are serialized to executors, so cannot hold DataFrames.

    ``members`` has distinct rows of group ``label`` and ``owner``, with an ``is_core`` flag.
    ``texts`` has one row per distinct member text.
    """

    columns: tuple[str, ...]

    @property
    def schema(self) -> pa.Schema:
        return pa.schema([(name, pa.int64()) for name in self.columns])

    @abstractmethod
    def compare_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare rows of ``texts`` sorted by ``tile``, yielding results that match ``schema``.

        Within a tile, every ``is_probe`` row must be compared with every ``is_target`` row.
        """

    def meet(
        self, probes: DataFrame, targets: DataFrame, texts: DataFrame, block_texts: int
    ) -> DataFrame:
        """Compare each probe exactly once with each target in its group, one block pair at a time.

        ``probes`` and ``targets`` must be materialized core members with a ``bytes`` column.
        """
        return self._compared(
            _assign_tiles(
                _plan_comparison_grids(probes, targets, _GROWTH_FACTOR * block_texts)
            ),
            texts,
        )

    def _compared(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        assignments = assignments.withColumn("tile", xxhash64("label", "tile")).drop(
            "label"
        )
        tiles = broadcast_if_small(assignments).join(texts.drop("bytes"), "owner")
        tiles = tiles.repartition("tile").sortWithinPartitions("tile")
        return map_partitions(tiles, self.compare_tiles, from_arrow_schema(self.schema))


class TileComparator(GroupComparator):
    """Compares one tile at a time, with members represented as named tuples."""

    @abstractmethod
    def digest(self, texts: pa.Array) -> pa.Array:
        """Compute the per-text features that ``compare`` reads from each member's ``digest``."""

    @abstractmethod
    def compare(self, probes: Sequence, targets: Sequence) -> Iterable[tuple[int, ...]]:
        """Compare probe and target rows, returning tuples of one integer per ``columns`` entry."""

    def _members(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        member_cls = namedtuple("Member", [*batch.schema.names, "digest"])
        return map(
            member_cls, *map(as_list, [*batch.columns, self.digest(batch["text"])])
        )

    def compare_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(self._members, slice_batches(batches)))
        tiles = (list(tile) for _, tile in groupby(rows, lambda row: row.tile))
        join_sides = (
            ([m for m in t if m.is_probe], [m for m in t if m.is_target]) for t in tiles
        )
        for results in batched(
            chain.from_iterable(starmap(self.compare, join_sides)), 10_000
        ):
            yield pa.record_batch(
                list(np.array(results, np.int64).T), schema=self.schema
            )


class CandidateVerifier(GroupComparator):
    """Verifies candidate groups, comparing only as many members as needed to resolve each one.

    Every pair of similar texts must share a group in which at least one of them is a core member.
    """

    regroupings: int
    # Regrouping is only worth its overhead for groups with more blocks than this threshold.
    crowd_blocks = 1

    @abstractmethod
    def condense(self, results: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Compact the results into an equivalent materialized table with the same columns."""

    @abstractmethod
    def unsettled(
        self, members: DataFrame, texts: DataFrame, results: DataFrame
    ) -> DataFrame:
        """Return members that could yield more results if compared with the rest of their group."""

    @abstractmethod
    def regroup(
        self, members: DataFrame, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Split groups into smaller ones, keeping every similar pair within them together."""

    def verify(
        self,
        members: DataFrame,
        texts: DataFrame,
        scratch: ScratchSpace,
        block_texts: int = BLOCK_TEXTS,
    ) -> DataFrame:
        """Compare the members of each group and return the compacted results.

        ``members`` and ``texts`` must be materialized.
        """
        sizes = scratch.materialize(texts.select("owner", "bytes"))
        results = []
        grid_block_texts = _GROWTH_FACTOR * block_texts
        for regroupings_left in range(self.regroupings, -1, -1):
            block_plan = scratch.materialize(
                _plan_group_blocks(members, sizes, block_texts)
            )
            results.append(self._compared(_assign_blocks(block_plan), texts))
            results = [self.condense(union_all(results), scratch)]
            multi_block_members = block_plan.where("blocks > 1")
            if multi_block_members.isEmpty():
                return results[0]
            unresolved = scratch.materialize(
                self.unsettled(multi_block_members, texts, results[0])
            )
            if unresolved.isEmpty():
                return results[0]
            grid_plan = scratch.materialize(
                _plan_comparison_grids(
                    unresolved, multi_block_members, grid_block_texts
                )
            )
            required_owners = broadcast_if_small(grid_plan.select("owner"))
            texts = scratch.materialize(
                texts.join(required_owners, "owner", "left_semi")
            )
            should_regroup = lit(regroupings_left > 0) & (
                least("rows", "columns") > self.crowd_blocks
            )
            results.append(
                self._compared(_assign_tiles(grid_plan.where(~should_regroup)), texts)
            )
            if grid_plan.where(should_regroup).isEmpty():
                break
            members = (
                grid_plan.where(should_regroup)
                .selectExpr("parent AS label", "owner")
                .distinct()
            )
            original_groups = scratch.materialize(
                members.withColumn("is_core", lit(True))
            )
            regrouped = scratch.materialize(self.regroup(members, texts, scratch))
            members = min(
                regrouped,
                original_groups,
                key=partial(_estimate_shuffled_texts, block_texts=grid_block_texts),
            )
        return self.condense(union_all(results), scratch)


def _estimate_shuffled_texts(members: DataFrame, block_texts: int) -> int:
    """Estimate the texts shuffled to replicate each member to every core block in its group."""
    shuffle_count = expr(f"count(*) * ceil(count_if(is_core) / {block_texts}) AS sent")
    return (
        members.groupBy("label")
        .agg(shuffle_count)
        .selectExpr("nvl(sum(sent), 0)")
        .first()[0]
    )


def _plan_group_blocks(
    members: DataFrame, sizes: DataFrame, block_texts: int
) -> DataFrame:
    """Return the members of non-redundant groups, with each group's ``blocks`` and ``anchor``.

    A group is redundant if it has a single member, or if all its members are core in one other
    group with a lower label.
    """
    min_core_label = expr(
        "nvl(min(IF(is_core, label, NULL)) OVER (PARTITION BY owner), label)"
    )
    with_sizes = members.withColumn("home", min_core_label).join(
        broadcast_if_small(sizes), "owner"
    )
    groups = with_sizes.groupBy("label").agg(
        expr(
            "count(*) > 1 AND (min(home) < max(home) OR min(home) >= label) AS matters"
        ),
        expr("min(owner) FILTER (WHERE is_core) AS anchor"),
        expr(f"{_block_count_sql(block_texts)} AS blocks"),
    )
    groups = groups.where("matters").drop("matters")
    return lookup_join(
        with_sizes.drop("home"), groups, "label", spread_by="owner", keys_like=members
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its group, and replicate the anchor to every block."""
    block_index = "pmod(xxhash64(label, owner), blocks)"
    tiles = f"IF(owner = anchor, sequence(0, blocks - 1), array({block_index}))"
    roles = ("true AS is_probe", "true AS is_target")
    return members.selectExpr("label", "owner", f"explode({tiles}) AS tile", *roles)


def _plan_comparison_grids(
    unresolved: DataFrame, members: DataFrame, block_texts: int
) -> DataFrame:
    """Plan remaining comparisons as grids of ``rows`` probe blocks by ``columns`` target blocks.

    Unresolved core members are compared with their whole group, and unresolved non-core members
    only with its core members.
    """
    common_columns = ("label AS parent", "owner", "bytes")
    probes = unresolved.selectExpr(
        *common_columns, "is_core AS of_core", "true AS is_probe"
    )
    target_grids = "explode(IF(is_core, array(true, false), array(true))) AS of_core"
    grid_members = probes.union(
        members.selectExpr(*common_columns, target_grids, "false AS is_probe")
    )
    grid_members = grid_members.withColumn("label", xxhash64("parent", "of_core"))
    grids = grid_members.groupBy("label").agg(
        expr(f"{_block_count_sql(block_texts, 'is_probe')} AS rows"),
        expr(f"{_block_count_sql(block_texts, 'NOT is_probe')} AS columns"),
    )
    return lookup_join(
        grid_members,
        grids.where("rows > 0 AND columns > 0"),
        "label",
        spread_by="owner",
    )


def _assign_tiles(grid_plan: DataFrame) -> DataFrame:
    """Replicate each probe across one row of its grid, and each target across one column."""
    row, column = (
        f"pmod(xxhash64(label, owner), {axis})" for axis in ("rows", "columns")
    )
    tiles = f"""IF(is_probe,
        sequence({row} * columns, ({row} + 1) * columns - 1),
        sequence({column}, rows * columns - 1, columns)
    )"""
    roles = ("is_probe", "NOT is_probe AS is_target")
    return grid_plan.selectExpr("label", "owner", f"explode({tiles}) AS tile", *roles)


def build_candidate_groups(keys: DataFrame) -> DataFrame:
    """Build group memberships from materialized rows of ``key``, ``owner`` and ``is_core``.

    Keys with the same lowest core owner are merged into one group, so a cluster of duplicates
    produces only a few groups.
    """
    labels = keys.where("is_core").groupBy("key").agg(expr("min(owner) AS label"))
    labeled_keys = lookup_join(keys, labels, "key", spread_by="owner")
    return labeled_keys.groupBy("label", "owner").agg(
        expr("bool_or(is_core) AS is_core")
    )
