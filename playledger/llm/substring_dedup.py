"""Remove long passages that also appear in an earlier document, at any position in the text.

Matches are found by streaming texts through one FM-index per shard. Sharding is content-based, so a
text does not have to be checked against every shard. Each window of words is routed by its
*anchor* (minimizer), the smallest hash among its word n-grams, so identical windows always land in
the same shard. Consecutive windows usually share an anchor and are shuffled as one *passage*.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
    zip_with,
)

from playledger.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    bind_once,
    quoted_col,
    unique_column_name,
    word_count,
)
from playledger.llm.fm_index import TimestampedIndex
from playledger.llm.tasks import map_shards, map_text_slices
from playledger.llm.words import (
    RollingHash,
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    sliding_minima,
    split_words,
    hash_strings,
)
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.sources.scratch import ScratchSpace, materialize

WINDOW_WORDS = 50
# Anchors with more distinct passages than this are split across several shards.
MAX_BUCKET_PASSAGES = 512

_ANCHOR_DIVISOR = 4
_SHARD_BYTES = 4 * 2**20
_TEXT_KEY = ["doc", "version"]
_PASSAGE_KEY = ["anchor", "digest"]
_SPAN_SCHEMA = "doc long, version long, start int, end int"


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side steps of the search. Each maps one record batch to another."""

    window: int
    anchor_words: int
    crowd: int

    def passages(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """Split texts into passages and return the span, anchor and digest of each.

        Each window belongs to exactly one passage. If the batch has a ``matched`` column, windows
        within those spans are skipped.
        """
        words, distinct_words = split_words(texts["text"])
        hashes = RollingHash(hash_strings(distinct_words)[words.values])
        ngram_size = self.anchor_words
        window_counts = np.maximum(words.sizes - self.window + 1, 0)
        rows = np.repeat(np.arange(len(words)), window_counts)
        window_starts = concat_ranges(words.bounds[:-1], window_counts)
        if "matched" in texts.schema.names:
            starts, ends = _to_slice_offsets(texts["matched"], words)
            is_unmatched = ~np.isin(
                window_starts, concat_ranges(starts, ends - starts - self.window + 1)
            )
            rows = rows[is_unmatched]
            window_starts = window_starts[is_unmatched]
        ngram_hashes = hashes.of(slice(-ngram_size), slice(ngram_size, None))
        anchors = sliding_minima(ngram_hashes, self.window - ngram_size + 1)[
            window_starts
        ]

        # Repetitive text keeps the same anchor, so split long runs to bound the passage length.
        indices = np.arange(len(rows))
        is_run_start = run_start_mask(rows, anchors, window_starts - indices)
        offsets_in_run = indices - np.maximum.accumulate(indices * is_run_start)
        first_windows = np.flatnonzero(offsets_in_run % self.window == 0)
        starts = window_starts[first_windows]
        rows = rows[first_windows]
        ends = starts + np.diff(first_windows, append=len(indices)) + self.window - 1
        spans = _build_span_batch(
            texts, rows, starts - words.bounds[rows], ends - words.bounds[rows]
        )
        spans = spans.append_column(
            "anchor", pa.array(anchors[first_windows].view(np.int64))
        )
        return spans.append_column(
            "digest", pa.array(hashes.of(starts, ends).view(np.int64))
        )

    def quote(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per ``wanted`` passage, replacing its span with the extracted ``text``."""
        words, distinct_words = split_words(texts["text"])
        requested = pa.RecordBatch.from_struct_array(texts["wanted"].flatten())
        starts, ends = _to_slice_offsets(texts["wanted"], words)
        passage_words = distinct_words.take(
            words.values[concat_ranges(starts, ends - starts)]
        )
        word_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(ends - starts).astype(np.int32), passage_words
        )
        passage_texts = pc.binary_join(word_lists, pa.scalar(" ", passage_words.type))
        return requested.drop_columns(["start", "end"]).append_column(
            "text", passage_texts
        )

    def matches(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        """Index a shard's distinct passages and return each row's matches of at least one window."""
        words, distinct_words = split_words(shard["text"])
        symbols = RaggedArray(words.values + 1, words.bounds)
        doc_ids = shard["doc"].to_numpy()
        timestamps = np.unique(doc_ids, return_inverse=True)[1]
        first_rows = np.flatnonzero(doc_ids == shard["first_doc"].to_numpy())
        index = TimestampedIndex(
            symbols.take(first_rows), timestamps[first_rows], len(distinct_words) + 1
        )
        match_lengths = index.matching_statistics(symbols, timestamps)
        positions = np.flatnonzero(match_lengths >= self.window)
        positions = positions[run_start_mask(positions + match_lengths[positions])]
        rows = np.searchsorted(words.bounds, positions, side="right") - 1
        starts = positions - words.bounds[rows]
        return _build_span_batch(shard, rows, starts, starts + match_lengths[positions])


def _to_slice_offsets(spans: pa.ListArray, words: RaggedArray) -> list[np.ndarray]:
    """Convert per-text span starts and ends to offsets into the flattened word array."""
    offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    return [
        offsets + spans.flatten().field(name).to_numpy() for name in ("start", "end")
    ]


def _build_span_batch(
    texts: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    columns = [
        *texts.select(_TEXT_KEY).take(rows).columns,
        *np.array([starts, ends], np.int32),
    ]
    return pa.record_batch(columns, [*_TEXT_KEY, "start", "end"])


def _find_candidate_passages(
    texts: DataFrame, search: _PassageSearch, scratch: ScratchSpace
) -> DataFrame:
    """Return passages whose anchor appears in more than one document.

    Only these can contain a duplicate window.
    """
    with ScratchSpace(scratch.spark) as temp_scratch:
        schema = f"{_SPAN_SCHEMA}, anchor long, digest long"
        passages = temp_scratch.materialize(
            map_text_slices(texts, search.passages, schema)
        )
        anchors = passages.groupBy("anchor").agg(
            expr("min(doc) < max(doc) AS is_shared")
        )
        shared_anchors = temp_scratch.materialize(
            anchors.where("is_shared").select("anchor")
        )
        return scratch.materialize(
            lookup_join(passages, shared_anchors, "anchor", "left_semi", "doc, start")
        )


def _deduplicate_passages(
    texts: DataFrame, candidates: DataFrame, search: _PassageSearch
) -> DataFrame:
    """Return one row per distinct passage, with its ``text`` and its first and last document."""
    distinct_passages = candidates.groupBy(_PASSAGE_KEY).agg(
        expr("min(struct(doc, version, start, end)) AS first"),
        expr("max(doc) AS last_doc"),
    )
    fields = "anchor, digest, first.doc AS first_doc, last_doc, first.start, first.end"
    passages_by_text = distinct_passages.groupBy("first.doc", "first.version").agg(
        expr(f"collect_list(struct({fields})) AS wanted")
    )
    sources = lookup_join(
        texts,
        candidates.select("doc").distinct(),
        "doc",
        "left_semi",
        "version",
        candidates,
    )
    schema = "anchor long, digest long, first_doc long, last_doc long, text string"
    # Deduplicate with row_number so that each task emits only one row per text.
    row_number = expr(
        "row_number() OVER (PARTITION BY doc, version ORDER BY doc) AS copy"
    )
    sources = (
        sources.select(*_TEXT_KEY, "text", row_number).where("copy = 1").drop("copy")
    )
    return map_text_slices(
        sources.join(passages_by_text, _TEXT_KEY), search.quote, schema
    )


def _find_repeated_spans(
    texts: DataFrame, search: _PassageSearch, scratch: ScratchSpace
) -> DataFrame:
    """Return possibly overlapping word spans that cover every window also found in a lower ``doc``.

    Each passage is queried once for its first document and once for all later documents combined,
    so a million copies cost no more to search than two. Skewed anchors are salted into several
    parts. Windows with no match in their part are searched again, each as its own anchor.
    """
    candidates = _find_candidate_passages(texts, search, scratch)
    distinct_passages = scratch.materialize(
        _deduplicate_passages(texts, candidates, search)
    )
    part_counts = distinct_passages.groupBy("anchor").agg(
        expr(f"ceil(count(*) / {search.crowd}) AS parts")
    )
    # A full-window anchor has at most one passage of each length, so it never needs splitting.
    needs_split = (col("parts") > 1) & lit(search.anchor_words < search.window)
    skewed_anchors = scratch.materialize(part_counts.where(needs_split))
    queries = lookup_join(
        distinct_passages, skewed_anchors, "anchor", "left", spread_by="digest"
    ).selectExpr(
        "explode(array_distinct(array(first_doc, last_doc))) AS doc",
        "xxhash64(anchor, pmod(digest, parts)) AS shard",
        *("digest AS version", "anchor", "first_doc", "parts", "text"),
    )
    matches = scratch.materialize(
        map_shards(queries, "shard", search.matches, _SPAN_SCHEMA, _SHARD_BYTES)
    )
    if not skewed_anchors.isEmpty():
        matched_spans = matches.groupBy(_TEXT_KEY).agg(
            expr("collect_list((start, end)) AS matched")
        )
        skewed_queries = (
            queries.where("parts > 1")
            .select(*_TEXT_KEY, "text")
            .join(matched_spans, _TEXT_KEY, "left")
        )
        window_search = replace(search, anchor_words=search.window)
        matches = matches.union(
            _find_repeated_spans(
                scratch.materialize(skewed_queries), window_search, scratch
            )
        )
    matches = matches.join(
        queries.select(*_TEXT_KEY, "anchor", "first_doc"), _TEXT_KEY
    ).selectExpr(
        *("anchor", "version AS digest", "first_doc", "doc = first_doc AS for_first"),
        *("start AS skipped", "end - start AS size"),
    )
    return (
        lookup_join(
            candidates,
            scratch.materialize(matches),
            _PASSAGE_KEY,
            spread_by="doc, start",
        )
        .where("for_first = (doc = first_doc)")
        .selectExpr(
            *_TEXT_KEY, "start + skipped AS start", "start + skipped + size AS end"
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted ``spans`` array per text."""
    window_prefix = "PARTITION BY doc, version ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        spans.selectExpr(
            "*", f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS opens"
        )
        .selectExpr(
            "*", f"count_if(opens) OVER ({window_prefix} CURRENT ROW) AS number"
        )
        .groupBy(*_TEXT_KEY, "number")
        .agg(expr("struct(min(start) AS start, max(end) AS end) AS span"))
        .groupBy(_TEXT_KEY)
        .agg(expr("sort_array(collect_list(span)) AS spans"))
    )


def _remove_spans(spans: Column) -> Column:
    """Remove the words in ``spans``, along with their trailing whitespace, from ``text``."""

    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(segments), "")

    padded_word_pattern = lit(
        f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"
    )
    return bind_once(
        regexp_extract_all("text", padded_word_pattern, 0), join_remaining_words
    )


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    crowd_passages: int = MAX_BUCKET_PASSAGES,
) -> DataFrame:
    """Remove from ``text`` every run of ``window_words`` words also found in a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original texts, before any removal, and repetition within a text is ignored.
    Whitespace between the remaining words is preserved. Texts of any length are searched in full.
    ``crowd_passages`` bounds the shard size and does not affect the result. ``documents`` is
    scanned three times.

    Every row is returned, with ``n_words`` (before removal), ``n_removed``, and the ``removed``
    spans as zero-based, end-exclusive word offsets. These overwrite columns of the same name; all
    other columns are preserved. A null text stays null and, like an empty one, has no words. Rows
    with a null id are treated as the latest. Rows that share an id, including duplicate rows, are
    not deduplicated against each other. Empty input produces empty output.
    """
    if window_words < 1 or crowd_passages < 1:
        raise ValueError("window_words and crowd_passages must be at least 1")
    search = _PassageSearch(
        window_words, max(window_words // _ANCHOR_DIVISOR, 1), crowd_passages
    )
    texts = documents.select(*document_key(), col("text").cast("string"))
    temp_col_name = unique_column_name(documents, "removal")
    with ScratchSpace(documents.sparkSession) as scratch:
        removals = _merge_spans(_find_repeated_spans(texts, search, scratch))
        removals = materialize(removals.select(struct("*").alias(temp_col_name)))

    removal, (doc, version) = quoted_col(temp_col_name), document_key()
    join_condition = (removal["doc"] == doc) & (removal["version"] == version)
    spans = coalesce(removal["spans"], array())
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    output_cols = {
        "text": when(removal.isNotNull(), _remove_spans(spans)).otherwise(col("text")),
        "n_words": word_count("text"),
        "n_removed": n_removed.cast("long"),
        "removed": spans,
    }
    joined = documents.join(broadcast_if_small(removals), join_condition, "left")
    return joined.withColumns(output_cols).drop(temp_col_name)
