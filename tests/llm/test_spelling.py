import random
from collections import Counter

import pytest

from playledger.llm import plain_sql, queries, spelling
from playledger.sources.tables import create_local_dataframe
from tests import compare
from tests.llm import corpus


def collect_variant_groups(spark, counts, **options):
    occurrences = create_local_dataframe(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )
    return sorted(compare.collect_rows(spelling.group_variants(occurrences, **options)))


def brute_force_variant_groups(counts):
    def find_neighbors(word):
        candidates = (other for other in counts if abs(len(other) - len(word)) < 2)
        return [other for other in candidates if corpus.levenshtein(word, other) == 1]

    neighbors = {word: find_neighbors(word) for word in counts}
    canonical_forms = {}
    for word, variants in neighbors.items():
        most_frequent = min(
            variants, key=lambda other: (-counts[other], other), default=None
        )
        canonical_forms[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= 2 * counts[word]
            else None
        )

    def find_root(word):
        return find_root(canonical_forms[word]) if canonical_forms[word] else word

    return sorted(
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(form),
        )
        for word, form in canonical_forms.items()
    )


@pytest.mark.parametrize("session, crowd", [("spark", 4096), ("shuffling", 6)])
def test_variant_groups_match_brute_force(request, session, crowd):
    rng = random.Random(crowd)
    words = [
        "".join(rng.choices("abé\U0001f600", k=rng.randint(1, 6))) for _ in range(350)
    ]
    words += [
        "stemmed" + "".join(rng.choices("abc", k=rng.randint(3, 5))) for _ in range(99)
    ]
    counts = {word: 2 ** rng.randrange(6) for word in words}
    spark = request.getfixturevalue(session)
    actual = collect_variant_groups(
        spark, counts, min_length=1, min_count=1, crowd_words=crowd
    )
    assert actual == brute_force_variant_groups(counts)


def test_canonical_forms_require_double_frequency_and_resolve_to_root(spark):
    # The misspellings are synthetic test data.
    counts = {
        "colour": 40,
        "color": 20,
        "colon": 20,
        "colom": 3,
        "collom": 2,
        "colo": 99,
    }
    assert collect_variant_groups(spark, counts) == [
        ("colom", "colon", "colon", 3, 2, 20),
        ("colon", None, "colon", 20, 2, None),
        ("color", "colour", "colour", 20, 3, 40),
        ("colour", None, "colour", 40, 1, None),
    ]
    chain = {"a" * (5 + step): 3 * 2**step for step in range(9)}
    assert {root for _, _, root, *_ in collect_variant_groups(spark, chain)} == {
        "a" * 13
    }


def test_extract_words_splits_on_non_letters_and_lowercases_only_ascii(spark):
    documents = corpus.make_documents(spark, ["ÉCOLE's Straße,HELLO2world tiny łódka"])
    assert [word for (word,) in spelling.extract_words(documents).collect()] == [
        *("École", "straße", "hello", "world")
    ]


def test_query_matches_reference_sql(spark, generated):
    connection = corpus.connect_duckdb(generated)
    lowercase_expr = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    words_expr = f"unnest(regexp_extract_all({lowercase_expr}, '[a-zÀ-ÿ]+'))"
    connection.sql(
        f"CREATE VIEW occurrences AS SELECT {words_expr} AS word FROM documents"
    )
    result = queries.spelling_variants(spark, str(generated))
    compare.assert_matches_sql(result, connection, plain_sql.SPELLING_VARIANTS)


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 1000
    long_word_df = corpus.make_documents(
        spark, [f"{long_word} {long_word} {long_word}c " * 3]
    )
    documents = corpus.make_edge_case_documents(spark).union(
        corpus.with_conflicting_columns(long_word_df)
    )
    occurrences = spelling.extract_words(documents).union(
        create_local_dataframe(spark, [(None,), ("",)] * 3, "w string")
    )
    rows_by_word = corpus.collect_by_id(
        spelling.group_variants(corpus.with_conflicting_columns(occurrences)), "word"
    )
    assert rows_by_word["harbour"]["n"] == 3 and not {None, ""} & rows_by_word.keys()
    assert rows_by_word[f"{long_word}c"]["root"] == long_word


def test_empty_input_returns_no_rows(spark):
    assert (
        spelling.group_variants(
            spelling.extract_words(corpus.make_documents(spark, []))
        ).collect()
        == []
    )
