"""Group words that are one edit apart under their most frequent spelling in a corpus.

A single edit leaves half of a word unchanged. The vocabulary is therefore partitioned into
*buckets* (the ``cell`` column) of words that match outside a range of positions, initially the
first or second half. Each shard of buckets gets a bidirectional FM-index, which matches the
unchanged half exactly and the other half with one error. A pair is counted only in the bucket whose
range contains its first mismatch. This avoids double counting and lets tasks emit one row per word
and bucket instead of one per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    expr,
    length,
    lit,
    regexp_extract_all,
    when,
)

from playledger.llm.fm_index import DELIMITER, BidirectionalIndex, append_delimiters
from playledger.llm.tasks import map_shards
from playledger.llm.words import RaggedArray, code_points, run_start_mask
from playledger.operators.frames import union_all
from playledger.operators.joins import lookup_join
from playledger.sources.scratch import ScratchSpace, materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2
# Buckets with more words than this are bisected again.
MAX_BUCKET_WORDS = 4096

_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NEIGHBORS_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(
    documents: DataFrame, *keep_cols: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``keep_cols`` and a ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Texts are never truncated, null or empty texts produce no words, and
    duplicate rows produce duplicate words. Other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{LETTERS}{{{max(min_length, 1)},}}"), 0)
    # ``lower`` is many times faster than ``translate`` and equivalent for ASCII.
    lowercase_expr = f"""IF(octet_length(word) = length(word),
        lower(word), translate(word, '{_UPPERCASE_LETTERS}', '{_UPPERCASE_LETTERS.lower()}'))"""
    exploded = documents.select(*keep_cols, explode_outer(matches).alias("word"))
    return exploded.where("word IS NOT NULL").withColumn("word", expr(lowercase_expr))


def _bisect_buckets(bucketed: DataFrame) -> DataFrame:
    """Assign each ``word`` to a bucket for each half of its range from ``low`` to ``high``.

    Positions refer to a query word of length ``size``, which is within one of the word's length.
    """
    midpoint_expr = "int((low + high) DIV 2)"
    halves_expr = (
        f"stack(2, low, {midpoint_expr}, {midpoint_expr}, high) AS (low, high)"
    )
    bucket_expr = "xxhash64(low, left(word, low), right(word, size - high)) AS cell"
    return (
        bucketed.selectExpr("word", "n", "size", halves_expr)
        .where("low < high")
        .selectExpr("*", bucket_expr)
    )


def _cells(
    vocabulary: DataFrame, max_bucket_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign words to buckets, repeatedly bisecting the oversized ones.

    Words in a bucket that cannot be bisected further differ in at most two letters.
    """
    sizes_expr = "explode(sequence(length(word) - 1, length(word) + 1)) AS size"
    bucketed = _bisect_buckets(
        vocabulary.selectExpr("*", sizes_expr).selectExpr(
            "*", "0 AS low", "size AS high"
        )
    )
    finalized = []
    while True:
        counts = bucketed.where("high - low > 1").groupBy("cell").count()
        oversized = scratch.materialize(counts.where(col("count") > max_bucket_words))
        if oversized.isEmpty():
            return union_all([*finalized, bucketed])
        with_counts = lookup_join(bucketed, oversized, "cell", "left", spread_by="word")
        needs_split = expr("count IS NOT NULL AND high - low > 1")
        finalized.append(with_counts.where(~needs_split).drop("count"))
        bucketed = scratch.materialize(_bisect_buckets(with_counts.where(needs_split)))


def _first_mismatch_positions(
    words: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    text = append_delimiters(words)
    positions = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    left = text.bounds[left]
    right = text.bounds[right]
    while len(active):
        letters = text.values[left[active] + positions[active]]
        active = active[
            (letters == text.values[right[active] + positions[active]])
            & (letters != DELIMITER)
        ]
        positions[active] += 1
    return positions


def _search_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return each word's neighbor count and best neighbor among the pairs assigned to each bucket."""
    is_bucket_start = run_start_mask(shard["cell"].to_numpy())
    bucket_ids = np.cumsum(is_bucket_start) - 1
    is_query = pc.utf8_length(shard["word"]).to_numpy() == shard["size"].to_numpy()
    can_match = (np.bincount(bucket_ids) > 1) & (np.bincount(bucket_ids, is_query) > 0)
    # Assign word ids in order of preference: descending frequency, then code-point order.
    shard = shard.filter(can_match[bucket_ids]).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    encoded = shard["word"].dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_chars = code_points(encoded.dictionary)
    sizes, lows, highs = (shard[name].to_numpy() for name in ("size", "low", "high"))

    rows = neighbor_ids = np.empty(0, np.int64)
    if shard.num_rows:
        ranks = np.cumsum(np.bincount(word_chars.values) > 0)
        words = RaggedArray(ranks[word_chars.values], word_chars.bounds)
        index = BidirectionalIndex(words, int(ranks[-1]) + 1)
        is_query = words.sizes[word_ids] == sizes
        for from_end, exact_lengths in (
            (False, sizes // 2),
            (True, sizes - sizes // 2),
        ):
            query_rows = np.flatnonzero(is_query & ((lows < sizes // 2) == from_end))
            query_indices, matches = index.one_edit_away(
                word_ids[query_rows], exact_lengths[query_rows], from_end
            )
            rows = np.append(rows, query_rows[query_indices])
            neighbor_ids = np.append(neighbor_ids, matches)
        positions = np.minimum(
            _first_mismatch_positions(words, word_ids[rows], neighbor_ids),
            sizes[rows] - 1,
        )
        in_range = (lows[rows] <= positions) & (positions < highs[rows])
        rows = rows[in_range]
        neighbor_ids = neighbor_ids[in_range]

    order = np.lexsort((neighbor_ids, rows))
    best_pairs = order[run_start_mask(rows[order])]
    best = shard.take(np.searchsorted(word_ids, neighbor_ids[best_pairs]))
    columns = [
        shard["word"].take(rows[best_pairs]),
        np.bincount(rows)[rows[best_pairs]],
    ]
    return pa.record_batch(
        [*columns, best["word"], best["n"]], ["word", "n_near", "best", "best_n"]
    )


def _resolve_roots(words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a ``form``.

    Uses pointer jumping, so each iteration halves the length of the remaining chains.
    """
    links = words.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links = links.selectExpr("word AS root", "root AS further")
        joined = scratch.materialize(
            lookup_join(links, next_links, "root", "left", spread_by="word")
        )
        links = joined.selectExpr("word", "nvl(further, root) AS root")
        if joined.where("further IS NOT NULL").isEmpty():
            return links


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    crowd_words: int = MAX_BUCKET_WORDS,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for a vocabulary.

    ``occurrences`` has one row per occurrence of a ``word``, as returned by ``extract_words``. The
    vocabulary consists of words with at least ``min_length`` code points and ``min_count``
    occurrences (``n``). Two words are neighbors if they differ by one inserted, deleted or
    substituted code point. A word's ``form`` is its most frequent neighbor if that neighbor is at
    least ``dominance`` times as frequent, and null otherwise. Its ``root`` is the last word in its
    chain of forms. Ties go to the first word in code-point order.

    Null and empty words are dropped, words are never truncated, and duplicate rows count as
    additional occurrences. ``crowd_words`` bounds the shard size and does not affect the result.
    Other columns are ignored. Empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    eligible_words = occurrences.select("word").where(
        length("word") >= max(min_length, 1)
    )
    word_counts = eligible_words.groupBy("word").agg(expr("count(*) AS n"))
    with ScratchSpace(occurrences.sparkSession) as scratch:
        vocabulary = scratch.materialize(word_counts.where(col("n") >= min_count))
        buckets = _cells(vocabulary, crowd_words, scratch)
        neighbors = map_shards(buckets, "cell", _search_shard, _NEIGHBORS_SCHEMA)
        totals = (
            union_all([vocabulary, neighbors])
            .groupBy("word")
            .agg(
                expr("max(n) AS n"),
                expr("nvl(sum(n_near), 0) AS n_near"),
                expr("min_by(best, (-best_n, best)) FILTER (WHERE n_near > 0) AS best"),
                expr("max(best_n) AS best_n"),
            )
        )
        is_dominant = col("best_n") >= dominance * col("n")
        form_cols = {
            "form": when(is_dominant, totals.best),
            "form_n": when(is_dominant, totals.best_n),
        }
        words = scratch.materialize(
            totals.withColumns(form_cols).drop("best", "best_n")
        )
        with_roots = words.join(_resolve_roots(words, scratch), "word", "left")
        columns = ("word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n")
        return materialize(with_roots.selectExpr(*columns))
