"""Cluster near-duplicate documents by word-shingle Jaccard similarity, with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from playledger.llm.candidates import (
    BLOCK_TEXTS,
    TileComparator,
    CandidateVerifier,
    get_distinct_texts,
    build_candidate_groups,
    find_shared_keys,
)
from playledger.llm.columns import WORD_PATTERN, quoted_col, unique_column_name
from playledger.llm.shingles import PartEnum, shingle_sets
from playledger.llm.tasks import staged_job, make_text_udf
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.operators.networks import connected_components
from playledger.sources.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_MAX_MATRIX_CELLS = 4_000_000


def _count_shared_shingles(
    probes: list[np.ndarray], targets: list[np.ndarray]
) -> np.ndarray:
    """Count the shingles shared by each probe-target pair by multiplying indicator matrices."""
    sets = probes + targets
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    present_by_side = np.zeros((2, shingle_ids.max() + 1), bool)
    present_by_side[(rows >= len(probes)).astype(int), shingle_ids] = True
    is_shared = present_by_side.all(axis=0)
    rows = rows[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    overlaps = np.zeros((len(probes), len(targets)), np.int64)
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    shared_count = int(is_shared.sum())
    for start in range(0, shared_count, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        indicators = np.zeros(
            (len(sets), min(chunk_size, shared_count - start)), np.float32
        )
        indicators[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (indicators[: len(probes)] @ indicators[len(probes) :].T).astype(
            np.int64
        )
    return overlaps


@dataclass(frozen=True)
class ShingleComparator(TileComparator):
    """Compares texts by the Jaccard similarity of their shingles of ``width`` words."""

    width: int
    threshold: Fraction

    def digest(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.width)
        return pa.ListArray.from_arrays(
            sets.bounds.astype(np.int32), sets.values.view(np.int64)
        )

    def similar(self, probes: Sequence, targets: Sequence) -> np.ndarray:
        """Return a boolean matrix marking the probe-target pairs that meet the threshold."""
        if not probes or not targets:
            return np.zeros((len(probes), len(targets)), bool)
        sets = [[member.digest for member in side] for side in (probes, targets)]
        intersection = _count_shared_shingles(*sets)
        union = (
            np.add.outer(*([len(shingles) for shingles in side] for side in sets))
            - intersection
        )
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction, so that a similarity exactly equal to it matches."""
    return Fraction(threshold).limit_denominator(10**6)


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, or null if it contains no words."""
    return when(col("text").rlike(WORD_PATTERN), unhex(sha2("text", 256)))


def _find_spanning_edges(
    probes: Sequence, targets: Sequence, is_similar: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield at most one edge per document, preserving the connectivity of the similar pairs."""
    probe_ids, target_ids = (
        np.array([m.doc_id for m in side]) for side in (probes, targets)
    )
    pending_probes = is_similar.any(axis=1)
    while pending_probes.any():
        frontier, visited_targets, ids = (
            [pending_probes.argmax()],
            np.zeros(len(targets), bool),
            set(),
        )
        while len(frontier):
            pending_probes[frontier] = False
            new_targets = is_similar[frontier].any(axis=0) & ~visited_targets
            visited_targets |= new_targets
            ids.update(probe_ids[frontier].tolist(), target_ids[new_targets].tolist())
            frontier = np.flatnonzero(
                pending_probes & is_similar[:, new_targets].any(axis=1)
            )
        min_id = min(ids)
        yield from ((doc_id, min_id) for doc_id in ids - {min_id})


def _generate_candidates(
    texts: DataFrame, width: int, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate groups (``label``, ``owner``) such that every similar pair shares a group.

    Similar texts share at least ``min_shared`` signatures, so each can skip its ``min_shared - 1``
    most frequent ones, which are those that unrelated texts share through boilerplate. Signatures
    with the same minimum owner are merged, so a cluster of duplicates forms only a few groups.
    """
    scheme = PartEnum(threshold)

    def compute_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return scheme.signatures(shingle_sets(batch["text"], width))

    shared_keys = scratch.materialize(
        find_shared_keys(texts.select("text"), compute_signatures)
    )
    key_stats = shared_keys.groupBy("key").agg(
        expr("count(*) AS owners"), expr("min(owner) AS label")
    )
    by_frequency_desc = sort_array(
        collect_set(struct("owners", "label", "key")), asc=False
    )
    min_shared = lit(scheme.certain.astype(np.int64))[col("tag")].cast("int")
    return (
        lookup_join(shared_keys, key_stats, "key", spread_by="owner")
        .repartition("owner")
        .groupBy("owner", "tag")
        .agg(by_frequency_desc["label"].alias("labels"))
        .select(
            "owner",
            explode(F.slice("labels", min_shared, size("labels"))).alias("label"),
        )
        .distinct()
        .withColumn("is_core", lit(True))
    )


class _ComponentFinder(ShingleComparator, CandidateVerifier):
    """Finds the connected ``component`` of each linked ``node``."""

    columns = ("node", "component")
    regroupings = 1

    def compare(self, probes: Sequence, targets: Sequence) -> Iterator[tuple[int, int]]:
        return _find_spanning_edges(probes, targets, self.similar(probes, targets))

    def condense(self, results: DataFrame, scratch: ScratchSpace) -> DataFrame:
        return connected_components(results)

    def unsettled(
        self, members: DataFrame, items: DataFrame, results: DataFrame
    ) -> DataFrame:
        """Return the members not yet connected to the largest component of their group."""
        nodes = items.selectExpr("owner", "doc_id AS node").join(
            results, "node", "left"
        )
        nodes = nodes.selectExpr("owner", "nvl(component, node) AS component")
        assignments = members.join(nodes, "owner")
        sizes = assignments.groupBy("label", "component").count()
        largest_components = sizes.groupBy("label").agg(
            expr("max(struct(count, component)).component AS main")
        )
        assignments = lookup_join(
            assignments,
            largest_components,
            "label",
            spread_by="owner",
            keys_like=members,
        )
        return assignments.where("component <> main").select(members.columns)

    def regroup(
        self, members: DataFrame, items: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Regroup texts by prefix filtering on their rarest shingles, avoiding template shingles.

        Under any global shingle order, the prefixes of two similar sets share a shingle. It lies
        in an even shorter prefix of the smaller set, which is marked as core (Xiao et al., 2008).
        """
        shingles = make_text_udf(items.sparkSession, self.digest, "array<long>")("text")
        shingled = items.join(members, "owner", "left_semi").select(
            "owner", shingles.alias("shingles")
        )
        shingled = scratch.materialize(shingled)
        occurrences = shingled.selectExpr(
            "owner", "size(shingles) AS size", "explode(shingles) AS key"
        )
        shared_counts = scratch.materialize(
            occurrences.groupBy("key").count().where("count > 1")
        )
        ranked = (
            lookup_join(occurrences, shared_counts, "key", spread_by="owner")
            .groupBy("owner", "size")
            .agg(expr("sort_array(collect_list((count, key))).key AS keys"))
            .selectExpr(
                "owner",
                "size",
                "size(keys) AS common",
                "posexplode(keys) AS (place, key)",
            )
        )

        def build_prefix_filter(min_overlap: Fraction) -> str:
            return f"(common - place) * {min_overlap.denominator}L >= size * {min_overlap.numerator}L"

        is_core = f"{build_prefix_filter(2 * self.threshold / (1 + self.threshold))} AS is_core"
        prefix_keys = ranked.where(build_prefix_filter(self.threshold)).selectExpr(
            "key", "owner", is_core
        )
        return build_candidate_groups(scratch.materialize(prefix_keys))


def label_components(
    documents: DataFrame,
    width: int,
    threshold: float,
    block_texts: int,
    *extra_columns: Column,
) -> DataFrame:
    """Return ``doc_id``, ``extra_columns`` derived from ``text``, and ``component_id`` per row."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1], and a shingle needs a word")
    exact_threshold = threshold_to_fraction(threshold)
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    with staged_job(texts.sparkSession) as scratch:
        members = scratch.materialize(
            _generate_candidates(texts.dropna(), width, exact_threshold, scratch)
        )
        items = scratch.materialize(
            get_distinct_texts(members, texts.dropna(), scratch)
        )
        components = _ComponentFinder(width, exact_threshold).verify(
            members, items, scratch, block_texts
        )

    # Each distinct text was linked under its minimum id, so map its exact duplicates to that id.
    digests = materialize(
        texts.select("doc_id", *extra_columns, text_digest().alias("digest"))
    )
    duplicate_groups = (
        digests.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(expr("min(doc_id) AS original"), expr("count(*) AS copies"))
        .where("copies > 1")
    )
    node = expr("IF(doc_id IS NULL, NULL, nvl(original, doc_id))")
    return (
        lookup_join(digests, duplicate_groups, "digest", "left", spread_by="doc_id")
        .withColumn("node", node)
        .join(broadcast_if_small(components), "node", "left")
        .selectExpr(*digests.columns[:-1], "nvl(component, node) AS component_id")
    )


def find_similar_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``doc_id``, ``text``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``; ``component_id`` is the minimum id in the connected component. Texts of any length
    are compared in full. ``block_texts`` bounds task memory and never changes the result.

    Null, empty and blank texts have no links. Rows with a null id have no links and a null
    component. Rows that share an id are treated as one document with their combined links, and all
    are returned. Other columns are ignored, and empty input produces empty output.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(shingle_sets(texts, shingle_words).sizes)

    shingle_counts = make_text_udf(documents.sparkSession, count_shingles, "long")(
        "text"
    ).alias("n_shingles")
    return label_components(
        documents, shingle_words, threshold, block_texts, shingle_counts
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the lowest-id document, unchanged, from each component of ``find_similar_components``.

    Rows with a null id or no words are always kept, as are repeated copies of a retained row.
    """
    duplicate_id_column = unique_column_name(documents, "surplus_id")
    components = label_components(documents, shingle_words, threshold, BLOCK_TEXTS)
    duplicate_ids = materialize(
        components.where("doc_id <> component_id").select(
            col("doc_id").alias(duplicate_id_column)
        )
    )
    return documents.join(
        broadcast_if_small(duplicate_ids),
        col("doc_id") == quoted_col(duplicate_id_column),
        "anti",
    )
