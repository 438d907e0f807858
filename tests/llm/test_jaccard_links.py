from fractions import Fraction

import pytest

from playledger.llm.candidates import GroupComparator
from playledger.llm.jaccard_links import count_links
from tests import compare
from tests.llm import corpus
from tests.llm.test_jaccard import (
    brute_force_clusters,
    generate_near_duplicates,
    reference_shingles,
)


@pytest.mark.parametrize(
    "session, width, threshold, block_texts",
    [("spark", 4, "0.85", 128), ("shuffling", 5, "0.8", 2)],
)
def test_link_counts_match_brute_force(request, session, width, threshold, block_texts):
    texts = generate_near_duplicates(block_texts)
    min_similarity = Fraction(threshold)
    shingles = reference_shingles(texts, width)
    link_counts = [
        sum(len(a & b) >= min_similarity * len(a | b) for b in shingles) - 1 if a else 0
        for a in shingles
    ]
    expected = [
        (n, component, link_counts[n])
        for n, _, component in brute_force_clusters(texts, width, min_similarity)
    ]
    documents_df = corpus.make_documents(request.getfixturevalue(session), texts)
    result_df = count_links(documents_df, width, float(threshold), block_texts)
    assert sorted(compare.collect_rows(result_df)) == expected


def test_near_duplicates_are_compared_only_with_cluster_centre(spark, monkeypatch):
    template = " ".join(corpus.generate_words(100, "template"))
    original_meet = GroupComparator.meet
    comparison_counts = []

    def count_comparisons(self, probes, targets, *args):
        comparison_counts.append(probes.count() * targets.count())
        return original_meet(self, probes, targets, *args)

    monkeypatch.setattr(GroupComparator, "meet", count_comparisons)
    texts = [f"{template} {doc_id % 1000}" for doc_id in range(3000)]
    result_df = count_links(corpus.make_documents(spark, texts))
    assert sorted(compare.collect_rows(result_df)) == [
        (doc_id, 0, 2999) for doc_id in range(3000)
    ]
    assert sum(comparison_counts) == 1000


def test_handles_edge_case_rows(spark):
    expected = [
        (n, 1, 1) if n in (1, 2) else (n, n, 0) for n, *_ in corpus.EDGE_CASE_ROWS
    ]
    result_df = count_links(corpus.make_edge_case_documents(spark))
    assert compare.sort_rows(result_df.collect()) == compare.sort_rows(expected)


def test_handles_empty_input(spark):
    assert count_links(corpus.make_documents(spark, [])).isEmpty()
