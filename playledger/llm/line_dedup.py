"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

Exact duplicates are found first, by hash. The remaining lines are joined on segment keys, and only
those that share a key are fetched and compared. Lines are identified by a serial number throughout.
The keys are larger than the text, so a large corpus is processed one line-length range at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    explode_outer,
    expr,
    inline_outer,
    lit,
    ltrim,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from playledger.llm import segments
from playledger.llm.candidates import (
    CandidateVerifier,
    build_candidate_groups,
    find_shared_keys,
)
from playledger.llm.columns import (
    WORD_PATTERN,
    document_key,
    bind_once,
    quoted_col,
    unique_column_name,
)
from playledger.llm.edit_distance import (
    EditDistanceMatcher,
    EditTolerance,
    edit_distance_lower_bound,
    char_histograms,
)
from playledger.llm.key_blocks import groups_by_shared_segments
from playledger.llm.tasks import map_shards, map_text_slices, iter_shards, staged_job
from playledger.llm.words import (
    RaggedArray,
    as_list,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    run_start_mask,
)
from playledger.operators.frames import union_all
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.sources.scratch import ScratchSpace, materialize

MAX_EDITS = 2
EDIT_PERCENT = 5
MIN_CHARS = 20
# Groups of up to this many lines are verified in a single block, so they are shuffled only once.
BLOCK_LINES = 1024
# Above this many characters in total, the search runs in sequential passes to limit disk usage.
PASS_CHARS = 2**30
MAX_PASSES = 4

_TEXT_KEY_COLUMNS = ["doc", "version"]
_LINE_KEY_COLUMNS = (*_TEXT_KEY_COLUMNS, "line")
_CHARS_PER_KEY = 4
_MAX_LINE_LENGTH = 2**31 - 1
_MEMBER_SCHEMA = "label long, owner long, is_core boolean"
_COMPARE_BATCH_BYTES = 8 * 2**20
_COMPARE_BATCH_PAIRS = 2**19
_SAMPLED_LINES = 64
_SAMPLED_BYTES = 2**18
# Lower the broadcast threshold for serial number tables, which take 20x their stored size in memory.
_NARROW_RATIO = 1 / 4


def _split_lines(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the flattened lines of all texts and the line numbers within each text."""
    lines = pc.split_pattern(texts, "\n")
    counts = lines.value_lengths().to_numpy()
    return lines.flatten(), RaggedArray(
        concat_ranges(np.zeros_like(counts), counts), sizes_to_offsets(counts)
    )


def _hash_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the key, 128-bit digest and length of each line. Blank lines have length 0."""
    lines, line_numbers = _split_lines(batch["text"])
    digests = b"".join(map(xxh3_128_digest, as_list(lines.cast(pa.large_binary()))))
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    lengths = pc.if_else(pc.ascii_is_space(lines), 0, pc.utf8_length(lines)).cast(
        pa.int32()
    )
    line_keys = [
        *batch.select(_TEXT_KEY_COLUMNS).take(line_numbers.rows).columns,
        line_numbers.values.astype(np.int32),
    ]
    return pa.record_batch(
        [*line_keys, high, low, lengths], [*_LINE_KEY_COLUMNS, "high", "low", "chars"]
    )


def _find_exact_duplicates(
    texts: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Find exact duplicate lines and return a per-document summary and a length histogram.

    The summary has one row per distinct input row, with its number of ``copies``, the ``serial`` of
    its first line, and ``repeats``, the line numbers that duplicate an earlier line. The histogram
    lists (minimum length, total characters) for narrow length buckets of the remaining lines.
    """
    schema = "doc long, version long, line int, high long, low long, chars int"
    with ScratchSpace(scratch.spark) as local_scratch:
        lines = map_text_slices(texts, _hash_lines, schema)
        lines = local_scratch.materialize(
            lines.withColumn("serial", monotonically_increasing_id())
        )
        digest_cols = ["high", "low"]
        line_key = struct(*_LINE_KEY_COLUMNS)
        hash_counts = lines.where("chars > 0").groupBy("high").count()
        repeated_hashes = local_scratch.materialize(
            hash_counts.where("count > 1").select("high")
        )
        candidates = local_scratch.materialize(
            lookup_join(lines, repeated_hashes, "high", "left_semi", "serial")
        )
        size_aggs = expr("max(chars) AS length"), expr(
            "sum(chars) - max(chars) AS surplus"
        )
        first_seen = candidates.groupBy(digest_cols).agg(
            F.min(line_key).alias("first"), *size_aggs
        )
        first_seen = local_scratch.materialize(first_seen)
        duplicates = lookup_join(
            candidates,
            first_seen.select(*digest_cols, "first"),
            digest_cols,
            spread_by="serial",
        )
        duplicates = duplicates.where(line_key != col("first")).selectExpr(
            *_TEXT_KEY_COLUMNS, "line AS repeat"
        )
        doc_stats = lines.groupBy(_TEXT_KEY_COLUMNS).agg(
            *map(expr, ("min(serial) AS serial", "count_if(line = 0) AS copies"))
        )
        doc_summary = scratch.materialize(
            doc_stats.unionByName(duplicates, allowMissingColumns=True)
            .groupBy(_TEXT_KEY_COLUMNS)
            .agg(
                *map(expr, ("max(serial) AS serial", "max(copies) AS copies")),
                expr("collect_set(repeat) AS repeats"),
            )
        )
        sizes = lines.selectExpr("chars AS length", "chars")
        sizes = sizes.union(first_seen.selectExpr("length", "-surplus")).where(
            "length > 0"
        )
        buckets = sizes.groupBy(expr("floor(16 * log2(length))").alias("class"))
        return doc_summary, sorted(
            buckets.agg(F.min("length"), F.sum("chars")).drop("class").collect()
        )


class _SearchPass(NamedTuple):
    """A search over one line-length range. ``turns`` is the number of key shuffle rounds."""

    shortest: int
    longest: int
    chars: int
    turns: int


def _plan_passes(
    classes: list[tuple[int, int]], tolerance: EditTolerance
) -> list[_SearchPass]:
    """Plan length ranges of similar data size that overlap so every near-duplicate pair shares one."""
    total_chars = sum(chars for _, chars in classes)
    num_passes = min(max(ceil(total_chars / PASS_CHARS), 1), MAX_PASSES)
    starts = [0]
    sizes = [0]
    cumulative_chars = 0
    prev_index = 0
    for length, chars in classes:
        pass_index = (2 * cumulative_chars + chars) * num_passes // (2 * total_chars)
        if pass_index > prev_index and sizes[-1]:
            starts.append(length)
            sizes.append(0)
        sizes[-1] += chars
        cumulative_chars = cumulative_chars + chars
        prev_index = pass_index
    rounds = (
        max(round(chars * num_passes / max(total_chars, 1)), 1) for chars in sizes
    )
    min_lengths = (start - int(tolerance.allowed(start)) for start in starts)
    return list(
        map(
            _SearchPass,
            min_lengths,
            [*(start - 1 for start in starts[1:]), _MAX_LINE_LENGTH],
            sizes,
            rounds,
        )
    )


def _get_unique_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return each line's ``owner``, key and ``text``, skipping short, blank and duplicate lines."""

    def drop_exact_duplicates(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "repeats")
        return transform(
            kept_indices, lambda i: struct(i.alias("line"), lines[i].alias("text"))
        )

    lines = texts.select(
        *_TEXT_KEY_COLUMNS,
        "serial",
        inline_outer(bind_once(split("text", "\n"), drop_exact_duplicates)),
    )
    has_min_length = substring("text", min_chars, 1) != ""
    is_blank = ltrim("text", lit(" \t\v\f\r")) == ""
    return lines.where(has_min_length & ~is_blank).selectExpr(
        "serial + line AS owner", *_LINE_KEY_COLUMNS, "text"
    )


def _partition_lines_by_pass(
    lines: DataFrame, passes: list[_SearchPass], scratch: ScratchSpace
) -> list[DataFrame]:
    """Return each pass's lines, materialized as partitions unless there is only one shuffle round."""
    if sum(search_pass.turns for search_pass in passes) == 1:
        return [lines]

    def get_pass_indices(length: Column) -> Column:
        conditions = (
            length.between(search_pass.shortest, search_pass.longest)
            for search_pass in passes
        )
        return array_compact(
            array(*(when(condition, i) for i, condition in enumerate(conditions)))
        )

    assigned = lines.withColumn(
        "pass", explode_outer(bind_once(F.length("text"), get_pass_indices))
    )
    # Reassign owner IDs: a shuffle scatters them, and keys only pack well when the IDs are consecutive.
    assigned = assigned.sortWithinPartitions("pass").withColumn(
        "owner", monotonically_increasing_id()
    )
    partitioned = scratch.materialize(assigned, partition_by="pass")
    return [
        partitioned.where(col("pass") == i).drop("pass") for i in range(len(passes))
    ]


def _generate_line_keys(
    lines: pa.RecordBatch, tolerance: EditTolerance
) -> segments.SegmentKeys:
    keys = segments.segment_keys(lines["text"], tolerance)
    return keys._replace(rows=lines["owner"].to_numpy().take(keys.rows))


def _fetch(lines: DataFrame, members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``owner``, key, ``text``, ``bytes`` and ``chars`` of lines in any candidate group."""
    line_ids = scratch.materialize(members.select("owner").distinct())
    candidate_lines = lines.join(
        broadcast_if_small(line_ids, _NARROW_RATIO), "owner", "left_semi"
    )
    return candidate_lines.selectExpr(
        "*", "octet_length(text) AS bytes", "length(text) AS chars"
    )


def _filter_by_length(
    members: DataFrame,
    candidate_lines: DataFrame,
    tolerance: EditTolerance,
    scratch: ScratchSpace,
) -> DataFrame:
    """Keep members whose length is within the edit tolerance of another member of their group."""
    line_lengths = scratch.materialize(candidate_lines.select("owner", "chars"))
    with_lengths = members.join(
        broadcast_if_small(line_lengths, _NARROW_RATIO), "owner"
    )
    length_window = "OVER (PARTITION BY label ORDER BY chars)"

    def within_tolerance(shorter: str, longer: str) -> str:
        max_edits = (
            f"greatest({tolerance.edits}, {longer} * {tolerance.percent}L DIV 100)"
        )
        return f"{longer} - {shorter} <= {max_edits}"

    length_counts = (
        with_lengths.groupBy("label", "chars")
        .count()
        .selectExpr(
            "*",
            f"lag(chars) {length_window} AS below",
            f"lead(chars) {length_window} AS above",
        )
    )
    has_match = f"count > 1 OR {within_tolerance('below', 'chars')} OR {within_tolerance('chars', 'above')}"
    unmatched = length_counts.where(f"({has_match}) IS NOT TRUE").select(
        "label", "chars"
    )
    matched = lookup_join(
        with_lengths,
        scratch.materialize(unmatched),
        unmatched.columns,
        "left_anti",
        spread_by="owner",
    )
    return matched.select(members.columns)


def _with_char_histograms(lines: pa.RecordBatch) -> pa.RecordBatch:
    return lines.drop_columns("text").append_column(
        "letters", char_histograms(lines["text"])
    )


def _find_histogram_candidates(
    members: pa.RecordBatch, tolerance: EditTolerance
) -> pa.RecordBatch:
    """Return members whose character histogram allows a match within their group.

    Each member is compared with successively longer ones until the length gap exceeds the tolerance.
    """
    members = members.sort_by([("label", "ascending"), ("chars", "ascending")])
    labels = members["label"].to_numpy()
    lengths = members["chars"].to_numpy().astype(np.int64)
    histograms = np.frombuffer(b"".join(as_list(members["letters"])), np.uint8)
    histograms = histograms.reshape(len(labels), -1)
    max_edits = tolerance.allowed(lengths)
    is_candidate = np.zeros(len(labels), bool)
    left = np.arange(len(labels))
    offset = 1
    while len(left := left[left + offset < len(labels)]):
        right = left + offset
        in_range = (labels[left] == labels[right]) & (
            lengths[right] - lengths[left] <= max_edits[right]
        )
        needs_check = in_range & ~(is_candidate[left] & is_candidate[right])
        i, j = left[needs_check], right[needs_check]
        may_match = (
            edit_distance_lower_bound(
                histograms[i], histograms[j], lengths[j] - lengths[i]
            )
            <= max_edits[j]
        )
        is_candidate[i[may_match]] = is_candidate[j[may_match]] = True
        left, offset = left[in_range], offset + 1
    return members.select(["label", "owner", "is_core"]).filter(is_candidate)


def _filter_by_char_histogram(
    members: DataFrame,
    candidate_lines: DataFrame,
    tolerance: EditTolerance,
    block_texts: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Drop members whose character histogram rules out every other member of their group.

    In a larger corpus, a line lands in more groups by chance, and its text would be shuffled to each.
    Groups of more than ``block_texts`` lines pass through unfiltered for the verifier to split.
    """
    large_groups = members.groupBy("label").count().where(col("count") > block_texts)
    large_groups = scratch.materialize(large_groups.select("label"))
    regular, oversized = (
        lookup_join(members, large_groups, "label", how, "owner")
        for how in ("anti", "semi")
    )
    lines = candidate_lines.select("owner", "chars", "text")
    histograms = map_text_slices(
        lines, _with_char_histograms, "owner long, chars int, letters binary"
    )
    with_histograms = regular.join(histograms.hint("merge"), "owner")
    candidates = map_shards(
        with_histograms,
        "label",
        partial(_find_histogram_candidates, tolerance=tolerance),
        _MEMBER_SCHEMA,
    )
    return candidates.unionByName(oversized)


@dataclass(frozen=True)
class _EarlierLineComparator(CandidateVerifier):
    """Finds the ``owner`` and key of each line that is a near duplicate of an earlier line."""

    tolerance: EditTolerance
    columns = ("owner", *_LINE_KEY_COLUMNS)
    regroupings = 1
    crowd_blocks = 2

    def compare_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return map(self._matches, iter_shards(batches, "tile", _COMPARE_BATCH_BYTES))

    def _matches(self, members: pa.RecordBatch) -> pa.RecordBatch:
        """Compare each probe with its tile's earlier targets in growing batches until one matches."""
        members = members.sort_by(
            [(name, "ascending") for name in ("tile", *_LINE_KEY_COLUMNS, "is_target")]
        )
        matcher = EditDistanceMatcher(members["text"])
        is_probe, is_target = (
            members[role].to_numpy(zero_copy_only=False)
            for role in ("is_probe", "is_target")
        )
        targets = np.flatnonzero(is_target)
        ends = sizes_to_offsets(is_target)[:-1]
        cursors = np.maximum.accumulate(
            ends * run_start_mask(members["tile"].to_numpy())
        )
        matched = np.zeros(members.num_rows, bool)
        batch_size = 1
        while len(pending := np.flatnonzero(is_probe & ~matched & (cursors < ends))):
            batch_size = min(batch_size, _COMPARE_BATCH_PAIRS // len(pending) + 1)
            counts = np.minimum(ends[pending] - cursors[pending], batch_size)
            later = np.repeat(pending, counts)
            earlier = targets[concat_ranges(cursors[pending], counts)]
            max_edits = self.tolerance.allowed(
                np.maximum(matcher.lengths[later], matcher.lengths[earlier])
            )
            candidates = matcher.may_be_within(later, earlier, max_edits)
            verified = candidates[
                matcher.within(
                    later[candidates], earlier[candidates], max_edits[candidates]
                )
            ]
            matched[later[verified]] = True
            cursors[pending] += counts
            batch_size *= 4
        return members.select(self.columns).filter(matched).cast(self.schema)

    def condense(self, matches: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return scratch.materialize(matches.distinct())

    def unsettled(
        self, members: DataFrame, items: DataFrame, matches: DataFrame
    ) -> DataFrame:
        return members.join(
            broadcast_if_small(matches.select("owner")), "owner", "left_anti"
        )

    def regroup(
        self, members: DataFrame, items: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Regroup templated lines by their rarest segments, which contain the variable parts.

        Any segment width that fits every line gives correct results, so a small sample can choose it.
        """
        edits, percent = self.tolerance
        num_segments = (
            f"greatest({edits}, length(text) * {percent}L DIV {100 - percent}) + 1"
        )
        lines = members.join(items.select("owner", "text", "bytes"), "owner")
        lines = scratch.materialize(lines.repartitionByRange("label", "owner"))
        sample_interval = (
            f"greatest(count(*) DIV {_SAMPLED_LINES}, sum(bytes) DIV {_SAMPLED_BYTES})"
        )
        group_stats = lines.groupBy("label").agg(
            expr(f"min(length(text) DIV ({num_segments})) AS widest"),
            expr(f"{sample_interval} AS gap"),
            expr("min(owner) AS first"),
        )
        sample = lookup_join(
            lines, scratch.materialize(group_stats), "label", spread_by="owner"
        )
        sample = sample.where("owner = first OR pmod(xxhash64(owner), gap + 1) = 0")
        widths = map_shards(sample, "label", self._widths, "label long, width long")
        lines = lookup_join(
            lines, scratch.materialize(widths), "label", spread_by="owner"
        )
        shared_keys = find_shared_keys(
            lines.sortWithinPartitions("label"), self._rare_keys
        )
        return build_candidate_groups(
            scratch.materialize(shared_keys).withColumn("is_core", col("tag") == 1)
        )

    def _widths(self, samples: pa.RecordBatch) -> pa.RecordBatch:
        starts, groups = zip(*_iter_label_groups(samples))
        widths = [
            segments.choose_segment_width(
                group["text"], self.tolerance, group["widest"][0].as_py()
            )
            for group in groups
        ]
        return pa.record_batch(
            {"label": samples["label"].take(list(starts)), "width": widths}
        )

    def _rare_keys(self, lines: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        group_keys = []
        salts = mix64(lines["label"].to_numpy().view(np.uint64))
        for start, group in _iter_label_groups(lines):
            width = group["width"][0].as_py()
            keys = segments.rare_segment_keys(group["text"], self.tolerance, width)
            group_keys.append(
                (keys.rows + start, keys.hashes ^ salts[start], keys.is_segment)
            )
        return tuple(map(np.concatenate, zip(*group_keys)))


def _iter_label_groups(lines: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Iterate over the start index and rows of each consecutive run with the same ``label``."""
    starts = np.flatnonzero(run_start_mask(lines["label"].to_numpy())).tolist()
    return (
        (start, lines[start:end]) for start, end in pairwise([*starts, lines.num_rows])
    )


def _find_near_duplicates(
    lines: DataFrame,
    search_pass: _SearchPass,
    tolerance: EditTolerance,
    block_texts: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the keys of near duplicates of earlier ``lines``. Only the result stays on disk."""
    with ScratchSpace(scratch.spark) as local_scratch:
        texts = lines.select("owner", "text")
        key_fn = partial(_generate_line_keys, tolerance=tolerance)
        estimated_keys = search_pass.chars // _CHARS_PER_KEY
        members = groups_by_shared_segments(
            texts, key_fn, estimated_keys, local_scratch, search_pass.turns
        )
        members = local_scratch.materialize(members)
        candidate_lines = local_scratch.materialize(
            _fetch(lines, members, local_scratch)
        )
        members = local_scratch.materialize(
            _filter_by_length(members, candidate_lines, tolerance, local_scratch)
        )
        members = _filter_by_char_histogram(
            members, candidate_lines, tolerance, block_texts, local_scratch
        )
        members = local_scratch.materialize(members)
        line_ids = local_scratch.materialize(members.select("owner").distinct())
        candidate_lines = local_scratch.materialize(
            candidate_lines.join(
                broadcast_if_small(line_ids, _NARROW_RATIO), "owner", "semi"
            )
        )
        near_duplicates = _EarlierLineComparator(tolerance).verify(
            members, candidate_lines, local_scratch, block_texts
        )
        return scratch.materialize(near_duplicates.select(*_LINE_KEY_COLUMNS))


def _find_lines_to_remove(
    documents: DataFrame,
    tolerance: EditTolerance,
    min_chars: int,
    block_texts: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each affected text's line numbers to remove (``lines``) and near-duplicate count (``n_near``)."""
    texts = documents.select(*document_key(), col("text").cast("string")).dropna()
    doc_summary, length_buckets = _find_exact_duplicates(texts, scratch)
    (max_copies,) = doc_summary.selectExpr("nvl(max(copies), 0)").first()
    texts = texts.join(
        broadcast_if_small(doc_summary.select(*_TEXT_KEY_COLUMNS, "serial", "repeats")),
        _TEXT_KEY_COLUMNS,
    )
    if max_copies > 1:
        texts = scratch.materialize(texts.dropDuplicates(["serial"]))

    unique_lines = _get_unique_lines(texts, min_chars)
    passes = _plan_passes(length_buckets, tolerance)
    pass_results = [
        _find_near_duplicates(lines, search_pass, tolerance, block_texts, scratch)
        for search_pass, lines in zip(
            passes, _partition_lines_by_pass(unique_lines, passes, scratch)
        )
    ]
    near_duplicates = union_all(pass_results).distinct()
    return (
        near_duplicates.selectExpr(
            *_TEXT_KEY_COLUMNS, "array(int(line)) AS lines", "1 AS n_near"
        )
        .union(
            doc_summary.where("size(repeats) > 0").selectExpr(
                *_TEXT_KEY_COLUMNS, "repeats", "0"
            )
        )
        .groupBy(_TEXT_KEY_COLUMNS)
        .agg(
            expr("flatten(collect_list(lines)) AS lines"), expr("sum(n_near) AS n_near")
        )
    )


def _deduplicate_lines(
    documents: DataFrame,
    name: str,
    tolerance: EditTolerance,
    min_chars: int,
    block_texts: int,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record the removals in the struct column ``name``."""
    if not 0 <= 2 * tolerance.edits < min_chars:
        raise ValueError(
            "min_chars must be more than twice max_edits, which cannot be negative"
        )
    if tolerance.percent not in range(26):
        raise ValueError("edit_percent must be a whole number from 0 to 25")
    with staged_job(documents.sparkSession) as scratch:
        removals = _find_lines_to_remove(
            documents, tolerance, min_chars, block_texts, scratch
        )
        removals = materialize(removals.select(struct("*").alias(name)))
    removal, (doc, version) = quoted_col(name), document_key()

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), removal["lines"])
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    join_condition = (removal["doc"] == doc) & (removal["version"] == version)
    deduplicated_text = when(
        removal.isNotNull(), bind_once(split("text", "\n"), rebuild_text)
    )
    joined = documents.join(broadcast_if_small(removals), join_condition, "left")
    return joined.withColumn("text", coalesce(deduplicated_text, "text"))


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    block_texts: int = BLOCK_LINES,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Remove lines of ``text`` that duplicate an earlier line, ordered by ``doc_id`` and position.

    Text is split on line feeds. A line is removed if it is an exact or near duplicate of any earlier
    line, even one that was itself removed. Two lines are near duplicates if both have at least
    ``min_chars`` code points and their edit distance is at most ``max_edits`` or ``edit_percent``
    percent of the longer line's length, whichever is greater. Shorter lines must match exactly,
    since a few edits would turn them into unrelated lines. Lines are never truncated for comparison;
    ``block_texts`` bounds memory per task and does not affect the result.

    Every row is returned with the counts ``n_exact_removed`` and ``n_near_removed``, which overwrite
    existing columns of those names. Other columns, blank lines and null texts are preserved.
    Null IDs sort last, and ties on ID are broken by a hash of the text. Duplicate rows count as one
    document and all get the same result. Empty input produces empty output.
    """
    removal_col = unique_column_name(documents, "removal")
    n_removed = coalesce(array_size(quoted_col(removal_col)["lines"]), lit(0))
    n_near = coalesce(quoted_col(removal_col)["n_near"], lit(0))
    counts = {"n_exact_removed": n_removed - n_near, "n_near_removed": n_near}
    tolerance = EditTolerance(max_edits, edit_percent)
    deduplicated = _deduplicate_lines(
        documents, removal_col, tolerance, min_chars, block_texts
    )
    return deduplicated.withColumns(counts).drop(removal_col)


def drop_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Like ``remove_repeated_lines``, but omit the counts and drop rows with no words left."""
    removal_col = unique_column_name(documents, "removal")
    tolerance = EditTolerance(max_edits, edit_percent)
    deduplicated = _deduplicate_lines(
        documents, removal_col, tolerance, min_chars, BLOCK_LINES
    )
    return deduplicated.drop(removal_col).where(col("text").rlike(WORD_PATTERN))
