import random
import re

import pyarrow.parquet as pq
import pytest

from playledger.llm import plain_sql, queries, substring_dedup
from playledger.llm.columns import WORD_PATTERN
from tests import compare
from tests.llm import corpus


def brute_force_substring_dedup(texts, window):
    seen, results = set(), []
    for text in texts:
        words = re.findall(WORD_PATTERN, text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        results.append(
            (len(words), removed, [w for i, w in enumerate(words) if i not in removed])
        )
    return results


def summarize_result(row):
    removed = [
        position
        for span in row["removed"]
        for position in range(span["start"], span["end"])
    ]
    assert len(removed) == row["n_removed"]
    assert all(
        a["end"] < b["start"] for a, b in zip(row["removed"], row["removed"][1:])
    )
    return row["n_words"], set(removed), re.findall(WORD_PATTERN, row["text"])


@pytest.mark.parametrize(
    "session, window, stock, crowd",
    [
        ("spark", 50, 5000, 512),
        ("spark", 8, 2, 3),
        ("spark", 1, 900, 1),
        ("shuffling", 12, 30, 2),
    ],
)
def test_substring_dedup_matches_brute_force(request, session, window, stock, crowd):
    rng = random.Random(window)
    sources = [corpus.generate_words(4 * window, seed, stock) for seed in range(6)] + [
        ["la"] * 5 * window
    ]
    texts = []
    for doc_id in range(80):
        words = []
        for segment in range(rng.randrange(4)):
            start = rng.randrange(2 * window)
            words += rng.choice(sources)[start : start + rng.randrange(3 * window)]
            words += corpus.generate_words(
                rng.randrange(window), f"{doc_id} {segment}", stock
            )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    texts += rng.choices(texts, k=10)
    documents = corpus.make_documents(request.getfixturevalue(session), texts)
    actual = corpus.collect_by_id(
        substring_dedup.remove_repeated_passages(documents, window, crowd)
    )
    assert [
        summarize_result(actual[doc_id]) for doc_id in range(len(texts))
    ] == brute_force_substring_dedup(texts, window)


def test_removes_only_full_windows_from_earlier_documents_and_preserves_whitespace(
    spark,
):
    passage = corpus.generate_words(50, seed=1)
    full_window = " ".join(passage)
    partial_window = " ".join(passage[:49])
    texts = [
        f"{full_window} {full_window}",
        f"{partial_window} end",
        f" Title\n\n{'\n'.join(passage)}  The\tend\n",
    ]
    actual = corpus.collect_by_id(
        substring_dedup.remove_repeated_passages(corpus.make_documents(spark, texts))
    )
    assert [actual[n]["text"] for n in range(3)] == [*texts[:2], " Title\n\nThe\tend\n"]
    assert actual[2]["removed"] == [{"start": 1, "end": 51}]


def test_query_matches_reference_sql(spark, generated):
    actual_df = queries.deduplicated_passages(spark, str(generated))
    compare.assert_matches_sql(
        actual_df, corpus.connect_duckdb(generated), plain_sql.DEDUPLICATED_PASSAGES
    )


def test_query_treats_null_or_blank_text_as_zero_words(spark, tmp_path):
    documents = corpus.make_documents(
        spark, [None, "", " \n", "\x0bone\xa0two \t three\x1f\r"]
    ).toArrow()
    pq.write_table(documents, tmp_path / "documents.parquet")
    actual_df = queries.deduplicated_passages(spark, str(tmp_path))
    compare.assert_matches_sql(
        actual_df, corpus.connect_duckdb(tmp_path), plain_sql.DEDUPLICATED_PASSAGES
    )


def test_handles_edge_case_rows(spark):
    duplicate_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, [corpus.LONG_TEXT])
    )
    documents = corpus.make_edge_case_documents(spark).union(duplicate_df)
    actual_df = substring_dedup.remove_repeated_passages(documents, window_words=5)
    expected = [(0, corpus.LONG_TEXT, 400_000, 0, "mine")]
    for doc_id, text, *_ in corpus.EDGE_CASE_ROWS:
        word_count = len(re.findall(WORD_PATTERN, text or ""))
        is_duplicate = doc_id in (2, 6)
        expected.append(
            (
                doc_id,
                "" if is_duplicate else text,
                word_count,
                word_count * is_duplicate,
                "mine",
            )
        )
    rows = compare.collect_rows(
        actual_df.select("doc_id", "text", "n_words", "n_removed", "removal")
    )
    assert compare.sort_rows(rows) == compare.sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.remove_repeated_passages(
            corpus.make_documents(spark, [])
        ).collect()
        == []
    )
