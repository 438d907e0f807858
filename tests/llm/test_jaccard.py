import random
import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from playledger.llm import jaccard, plain_sql, queries
from playledger.llm.shingles import PartEnum
from playledger.llm.words import RaggedArray, sizes_to_offsets
from tests import compare
from tests.llm import corpus


def reference_shingles(texts, width):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    return shingle_sets


def brute_force_clusters(texts, width, threshold):
    shingles = reference_shingles(texts, width)
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingles[doc_id]), label)
        for doc_id, label in enumerate(component_ids)
    ]


def generate_near_duplicates(seed):
    """Generate texts of varied length with similarities near the threshold, some in edit chains."""
    rng, texts = random.Random(seed), []
    shared_passage = corpus.generate_words(40, "passage")
    for size in (1, 2, 3, 4, 5, 9, 14, 30, 60, 60, 120, 400, 1500):
        words = corpus.generate_words(size, rng.random()) + shared_passage * (
            size == 60
        )
        for _ in range(60 if size == 120 else 12):
            variant = list(words)
            for _ in range(rng.randrange(size // 40 + 2)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(2)] = corpus.generate_words(
                    1, rng.random()
                )
            texts.append(rng.choice(" \t\n").join(variant))
            words = variant if rng.random() < 0.15 else words
    texts += [text.upper() for text in texts[::17]] + texts[::19]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "99/100", "1"])
def test_similar_sets_share_guaranteed_number_of_signatures(threshold):
    threshold = Fraction(threshold)
    rng = np.random.default_rng(3)
    scheme = PartEnum(threshold)
    assert scheme.certain.min() >= 1
    for overlap in [*range(1, 150), 700, 5000]:
        # Use the largest symmetric difference the threshold allows, in one set or split over both.
        max_diff = int(overlap / threshold) - overlap
        hashes = rng.integers(2**64, size=overlap + max_diff, dtype=np.uint64)
        for shift in {0, max_diff // 2}:
            pair = [np.sort(hashes[: overlap + shift]), np.sort(hashes[shift:])]
            sets = RaggedArray(
                np.concatenate(pair), sizes_to_offsets([len(side) for side in pair])
            )
            rows, keys, bands = scheme.signatures(sets)
            shared_bands = bands[(rows == 0) & np.isin(keys, keys[rows == 1])]
            assert any(
                (shared_bands == band).sum() >= scheme.certain[band]
                for band in set(shared_bands)
            )


@pytest.mark.parametrize(
    "session, width, threshold, block_texts",
    [("spark", 4, "0.85", 1000), ("spark", 5, "0.8", 4), ("shuffling", 5, "0.8", 10)],
)
def test_components_match_brute_force(request, session, width, threshold, block_texts):
    texts = generate_near_duplicates(block_texts)
    documents_df = corpus.make_documents(request.getfixturevalue(session), texts)
    result_df = jaccard.find_similar_components(
        documents_df, width, float(threshold), block_texts
    )
    assert sorted(compare.collect_rows(result_df)) == brute_force_clusters(
        texts, width, Fraction(threshold)
    )


def test_regroups_oversized_template_group_without_losing_links(spark, monkeypatch):
    rng = random.Random(8)
    template = corpus.generate_words(100, "template")
    texts = []
    for _ in range(300):
        variant = list(template)
        for _ in range(rng.choice([1, 2, 3, 3, 4, 4, 5])):
            variant[rng.randrange(100)] = rng.choice("abc")
        texts.append(" ".join(variant[rng.randrange(4) :]))
    regroup_spy = Mock(wraps=jaccard._ComponentFinder(4, Fraction("0.85")).regroup)
    monkeypatch.setattr(jaccard._ComponentFinder, "regroup", regroup_spy)
    result_df = jaccard.find_similar_components(
        corpus.make_documents(spark, texts), 4, 0.85, block_texts=2
    )
    assert sorted(compare.collect_rows(result_df)) == brute_force_clusters(
        texts, 4, Fraction("0.85")
    )
    assert regroup_spy.called


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:]), "É", "é"]
    result_df = jaccard.find_similar_components(
        corpus.make_documents(spark, texts), 4, 0.85
    )
    assert sorted(compare.collect_rows(result_df)) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 16, 2),
        (3, 1, 3),
        (4, 1, 4),
    ]


def test_query_matches_reference_sql(spark, generated):
    result_df = queries.similar_documents(spark, str(generated))
    compare.assert_matches_sql(
        result_df, corpus.connect_duckdb(generated), plain_sql.SIMILAR_DOCUMENTS
    )


def test_handles_edge_case_rows(spark):
    documents_df = corpus.make_edge_case_documents(spark)
    components_df = jaccard.find_similar_components(documents_df).select(
        "doc_id", "component_id"
    )
    expected_components = [
        (row[0], 1 if row[0] == 2 else row[0]) for row in corpus.EDGE_CASE_ROWS
    ]
    assert compare.sort_rows(components_df.collect()) == compare.sort_rows(
        expected_components
    )
    deduplicated_df = jaccard.drop_near_duplicates(documents_df)
    expected_df = documents_df.where("NOT doc_id <=> 2")
    assert deduplicated_df.columns == documents_df.columns
    assert compare.sort_rows(deduplicated_df.collect()) == compare.sort_rows(
        expected_df.collect()
    )


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_empty_input_and_blank_texts_produce_no_links(spark, texts):
    result_df = jaccard.find_similar_components(corpus.make_documents(spark, texts))
    assert sorted(compare.collect_rows(result_df)) == [
        (n, 0, n) for n in range(len(texts))
    ]
