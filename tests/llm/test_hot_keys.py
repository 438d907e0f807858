"""With broadcast joins disabled, a text duplicated in half the rows must not cause shuffle skew."""

import pytest
from pyspark.sql.functions import xxhash64

from playledger.llm import candidates, line_dedup
from playledger.sources.scratch import ScratchSpace
from tests.compare import get_largest_shuffle_share
from tests.llm import corpus


@pytest.fixture(scope="module")
def half_copies(shuffling):
    texts = [
        corpus.PROSE if n % 2 else " ".join(corpus.generate_words(70, n))
        for n in range(2000)
    ]
    return corpus.make_documents(shuffling, [*texts, f"{corpus.PROSE}!"]).select(
        "doc_id", "text"
    )


def test_jaccard_join_fetches_one_row_per_text_without_skew(shuffling, half_copies):
    text_hashes_df = half_copies.select(xxhash64("text").alias("owner")).distinct()
    with ScratchSpace(shuffling) as scratch:
        texts_df = candidates.get_distinct_texts(text_hashes_df, half_copies, scratch)
        assert sorted(row.doc_id for row in texts_df.collect()) == [
            0,
            1,
            *range(2, 2001, 2),
        ]
        assert get_largest_shuffle_share(texts_df) < 0.2


def test_line_dedup_fetches_one_row_per_text_without_skew(half_copies, monkeypatch):
    original_fetch, captured = line_dedup._fetch, []

    def fetch_spy(*args):
        fetched_df = original_fetch(*args)
        captured.extend(
            [
                {row.doc for row in fetched_df.collect()},
                get_largest_shuffle_share(fetched_df),
            ]
        )
        return fetched_df

    monkeypatch.setattr(line_dedup, "_fetch", fetch_spy)
    assert line_dedup.drop_repeated_lines(half_copies).count() == 1001
    fetched_ids, max_shuffle_share = captured
    assert {doc_id for doc_id in fetched_ids if doc_id % 2} == {
        1
    } and max_shuffle_share < 0.2
