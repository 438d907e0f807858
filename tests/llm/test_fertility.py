import math
from collections import Counter

import pytest
import sentencepiece

from playledger.llm import fertility, plain_sql, queries
from playledger.llm.vocabularies import vocabulary_path
from tests import compare
from tests.llm import corpus

RUSSIAN_TEXT = (
    "Утром в порту было тихо, и рынок ещё не открылся. Женщина в зелёном пальто считала ящики с "
    "рыбой, пока её брат спорил о цене льда. Выше по склону дети шли в школу мимо пекарен, "
    "мастерских и маленькой библиотеки, которая пережила два наводнения. Никто не ждал бури после "
    "обеда, хотя старые моряки потом говорили, что давно чувствовали её приближение."
)


def reasons(spark, texts, rules=fertility.QualityRules()):
    rows_by_id = corpus.collect_by_id(
        fertility.evaluate_quality(corpus.make_documents(spark, texts), rules)
    )
    return [rows_by_id[doc_id]["reason"] for doc_id in range(len(texts))]


def test_token_metrics_match_sentencepiece(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    documents_df = corpus.make_documents(
        spark, [corpus.PROSE, RUSSIAN_TEXT, "odd \U0001fae0 signs ༒ here"]
    )
    for row in fertility.evaluate_quality(
        documents_df, fertility.QualityRules([path])
    ).collect():
        ids = tokenizer.encode(row.text)
        probabilities = [count / len(ids) for count in Counter(ids).values()]
        assert row.chars_per_token == pytest.approx(
            len(row.text.replace(" ", "")) / len(ids)
        )
        assert row.fallback_share == pytest.approx(
            sum(map(tokenizer.is_byte, ids)) / len(ids)
        )
        assert row.token_entropy == pytest.approx(
            -sum(p * math.log2(p) for p in probabilities)
        )


def test_each_rule_reports_expected_rejection_reason(spark):
    words = corpus.PROSE.split()
    # These texts are corrupted on purpose.
    cases = {
        corpus.PROSE: None,
        RUSSIAN_TEXT: None,
        " ".join(words[:50]): None,
        " ".join(words[:49]): "too_short",
        " ".join(words[:45] + words[:15]): None,
        " ".join(words[:45] + words[:16]): "repetitive",
        " ".join(map(str, range(100))): "no_letters",
        " ".join(
            word + chr(0x1FA70 + n % 9) for n, word in enumerate(words)
        ): "byte_fallback",
        " ".join(".".join(word) for word in words): "short_tokens",
        " | | ".join(
            dict.fromkeys(word for word in words if len(word) > 5)
        ): "low_entropy",
    }
    assert reasons(spark, list(cases)) == list(cases.values())


def test_language_bounds_apply_only_to_latin_script_texts_in_that_language(spark):
    strict_bounds = {"en": fertility.QualityBounds(0.1, 1.0, 1.0, 0.0)}
    texts = [corpus.PROSE, RUSSIAN_TEXT]
    language_rules = fertility.QualityRules(language_bands=strict_bounds)
    assert reasons(spark, texts, language_rules) == ["long_tokens", None]
    script_rules = fertility.QualityRules(
        language_column=None, language_bands=strict_bounds
    )
    assert reasons(spark, texts, script_rules) == [None, None]


def test_query_matches_sql_word_counts_and_held_out_labels(spark, generated):
    quality_df = queries.quality_verdicts(spark, str(generated))
    connection = corpus.connect_duckdb(generated)
    counts_df = quality_df.select(connection.sql(plain_sql.WORD_COUNTS).columns)
    compare.assert_matches_sql(counts_df, connection, plain_sql.WORD_COUNTS)
    rows_by_id = corpus.collect_by_id(quality_df)
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]]["kept"])
        for label in corpus.stored(generated, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_handles_edge_case_rows(spark):
    documents_df = corpus.make_edge_case_documents(spark)
    rows = corpus.collect_records(fertility.evaluate_quality(documents_df))
    assert len(rows) == len(corpus.EDGE_CASE_ROWS)
    for row in rows:
        words = (row["text"] or "").encode().split()
        assert (row["n_words"], row["word_chars"]) == (
            len(words),
            len(b"".join(words).decode()),
        )
        assert (row["chars_per_token"] is None) == (not words)
        assert (row["kept"], row["label"]) == (row["text"] == corpus.PROSE, "mine")
    retained_rows = fertility.drop_low_quality(documents_df).collect()
    assert sorted(retained_rows) == sorted(documents_df.where("doc_id < 3").collect())


@pytest.mark.parametrize("texts", [[], [None], [""], ["one"], ["\xa0" * 10**6]])
def test_rejects_empty_and_near_empty_texts_as_too_short(spark, texts):
    assert reasons(spark, texts) == ["too_short"] * len(texts)
