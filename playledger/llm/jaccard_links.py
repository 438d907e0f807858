"""Count each document's links in the Jaccard similarity join without materializing the pairs.

Links never cross connected components. Jaccard distance obeys the triangle inequality, so the
*inner* texts, within half the maximum distance of a component's *centre*, form a clique whose links
are counted with one sum. Only the remaining texts are compared with their component, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, octet_length, xxhash64

from playledger.llm.candidates import BLOCK_TEXTS
from playledger.llm.jaccard import (
    SHINGLE_WORDS,
    THRESHOLD,
    ShingleComparator,
    threshold_to_fraction,
    label_components,
    text_digest,
)
from playledger.operators.joins import broadcast_if_small, lookup_join
from playledger.sources.scratch import ScratchSpace, materialize

# Comparison results hold only integers, so a text is keyed by its minimum id and a hash.
_TEXT_KEY_COLUMNS = ["doc_id", "version"]


class _LinkCounter(ShingleComparator):
    """Sums the ``copies`` of similar texts for each probe and each inner target."""

    columns = (*_TEXT_KEY_COLUMNS, "reached")

    def compare(
        self, probes: Sequence, targets: Sequence
    ) -> Iterator[tuple[int, int, int]]:
        is_similar = self.similar(probes, targets)
        probe_copies, target_copies = (
            np.array([m.copies for m in side]) for side in (probes, targets)
        )
        is_inner = np.array([target.is_inner for target in targets])
        counts = np.concatenate(
            [is_similar @ target_copies, (probe_copies @ is_similar) * is_inner]
        )
        for member, match_count in zip([*probes, *targets], counts.tolist()):
            if match_count:
                yield member.doc_id, member.version, match_count


def _aggregate_distinct_texts(labeled: DataFrame) -> DataFrame:
    """Return each distinct text's ``owner``, key columns, ``copies`` and component ``label``."""
    return (
        labeled.dropna()
        .groupBy("owner", col("component_id").alias("label"))
        .agg(expr("min(doc_id) AS doc_id"), expr("count(DISTINCT doc_id) AS copies"))
        .withColumn("version", xxhash64("owner"))
    )


def _get_linked_texts(
    distinct_texts: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the texts in components with more than one distinct text.

    A component's ``centre`` is the text with the most copies, with ties broken by lowest id.
    """
    components = distinct_texts.groupBy("label").agg(
        expr("count(*) AS texts"),
        expr("min(struct(-copies, doc_id, owner)).owner AS centre"),
    )
    components = scratch.materialize(components.where("texts > 1").drop("texts"))
    members = scratch.materialize(
        lookup_join(distinct_texts, components, "label", spread_by="owner")
    )
    member_texts = (
        texts.select(text_digest().alias("owner"), "text")
        .join(broadcast_if_small(members.select("owner")), "owner", "left_semi")
        .distinct()
    )
    texts_with_size = member_texts.withColumns(
        {"bytes": octet_length("text"), "is_core": lit(True)}
    )
    return texts_with_size.join(broadcast_if_small(members), "owner")


def _count_similar_documents(
    linked_texts: DataFrame,
    counter: _LinkCounter,
    block_texts: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Count the documents similar to each linked text, including its own copies."""
    members = linked_texts.drop("text")
    items = linked_texts.select("owner", "text", "copies", *_TEXT_KEY_COLUMNS)
    half_distance_counter = _LinkCounter(counter.width, (1 + counter.threshold) / 2)
    centres = members.where("owner = centre")
    outer_items = items.withColumn("is_inner", lit(False))
    inner_keys = half_distance_counter.meet(members, centres, outer_items, block_texts)
    inner_keys = broadcast_if_small(
        scratch.materialize(
            inner_keys.selectExpr(*_TEXT_KEY_COLUMNS, "true AS is_inner")
        )
    )
    members, items = (
        df.join(inner_keys, _TEXT_KEY_COLUMNS, "left").fillna({"is_inner": False})
        for df in (members, items)
    )
    members = scratch.materialize(members)

    inner_members = members.where("is_inner")
    clique_sizes = inner_members.groupBy("label").agg(expr("sum(copies) AS reached"))
    clique_counts = lookup_join(
        inner_members, clique_sizes, "label", spread_by="owner"
    ).select(*counter.columns)
    pairwise_counts = counter.meet(
        members.where("NOT is_inner"), members, items, block_texts
    )
    return (
        clique_counts.union(pairwise_counts)
        .groupBy(_TEXT_KEY_COLUMNS)
        .agg(expr("sum(reached) AS reached"))
    )


def count_links(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``component_id`` and ``n_links`` for each row of ``doc_id``, ``text``.

    Links and components follow ``jaccard.find_similar_components``. ``n_links`` is the exact number
    of other rows directly linked to a row, including exact duplicates. Duplicates and close
    variants take linear time regardless of their number. Each remaining member takes time
    proportional to the distinct texts in its component; ``block_texts`` bounds task memory.

    Texts are compared in full and the threshold is inclusive. Rows with a null id or no words have
    no links. Repeated rows count once but are all returned; different texts with the same id count
    separately. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    owner = text_digest().alias("owner")
    labeled = materialize(
        label_components(texts, shingle_words, threshold, block_texts, owner)
    )
    counter = _LinkCounter(shingle_words, threshold_to_fraction(threshold))
    with ScratchSpace(texts.sparkSession) as scratch:
        distinct_texts = scratch.materialize(_aggregate_distinct_texts(labeled))
        linked_texts = scratch.materialize(
            _get_linked_texts(distinct_texts, texts, scratch)
        )
        link_counts = materialize(
            distinct_texts.join(
                _count_similar_documents(linked_texts, counter, block_texts, scratch),
                _TEXT_KEY_COLUMNS,
                "left",
            )
            .selectExpr("owner", "nvl(reached, copies) - 1 AS n_links")
            .where("n_links > 0")
        )
    return lookup_join(
        labeled, link_counts, "owner", "left", spread_by="doc_id"
    ).selectExpr(
        "doc_id", "component_id", "IF(doc_id IS NULL, 0, nvl(n_links, 0)) AS n_links"
    )
