"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from playledger.llm import queries, secret_scan
from tests.llm import corpus


def make_fake_secret(alphabet, length, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX, BASE32, BASE64 = (
    char_class.alphabet for char_class in secret_scan.CHARACTER_CLASSES
)


def pattern_spans(text):
    rules = [
        ("assign", secret_scan.ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_texts(spark, texts, **options):
    rows = corpus.collect_by_id(
        secret_scan.scan_secrets(corpus.make_documents(spark, texts), **options)
    )
    return [
        [tuple(span.values())[:3] for span in rows[n]["secrets"]]
        for n in range(len(texts))
    ]


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "\U0001f600",
    ]
    fragments += [
        "AKIA",
        "AKIA" + "Q7" * 8,
        "abc",
        "0123456789ab",
        "secret=abc",
        "token = 'x.y/z+1'",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    assert scan_texts(spark, texts, classes=()) == list(map(pattern_spans, texts))


@pytest.mark.parametrize(
    "characters", secret_scan.CHARACTER_CLASSES, ids=lambda c: c.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    window_size = characters.window
    texts = [
        make_fake_secret(characters.alphabet[: 1 + n], window_size + n % 50, n)
        for n in range(120)
    ]

    def entropy(window):
        return -sum(
            count / window_size * math.log2(count / window_size)
            for count in Counter(window).values()
        )

    max_entropy = secret_scan.max_window_entropy(col("text"), characters)
    # The shuffle keeps Spark from evaluating the expression before it has been optimised.
    for text, actual in (
        corpus.make_documents(spark, texts)
        .repartition(2)
        .select("text", max_entropy)
        .collect()
    ):
        windows = (
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        )
        assert actual == pytest.approx(max(map(entropy, windows)), abs=1e-8)


def test_labels_high_entropy_strings_with_narrowest_character_class(spark):
    padded_secret = "z" * 300 + make_fake_secret(BASE64, 30, 2) + "z" * 300
    values = [
        make_fake_secret("0123456789ABCDEF", 32),
        make_fake_secret(BASE32, 32),
        make_fake_secret(BASE64, 40),
        padded_secret,
    ]
    kinds = ["entropy_hex", "entropy_base32", "entropy_base64", "entropy_base64"]
    actual = scan_texts(spark, [f"\U0001f600 use {value} here" for value in values])
    assert actual == [[(kind, 6, 6 + len(value))] for kind, value in zip(kinds, values)]


def test_detects_high_entropy_strings_without_digits(spark):
    # The keys are synthetic test data.
    keys = ["kQzWvXbNdHfRtYpLmJcGsAeUoIiBrTwZ", "kqzwvxbndhfrtyplmjcgsaeuoikbrtwz"]
    words = [
        "Rindfleischetikettierungsgesetzbuchdruck",
        "DEFAULT_WINDOW_BACKGROUND_STYLE",
    ]
    assert (
        scan_texts(spark, keys + words) == [[("entropy_base64", 0, 32)]] * 2 + [[]] * 2
    )


def test_suppresses_entropy_false_positives_but_not_pattern_matches(spark):
    benign_texts = [
        corpus.PROSE,
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "3f2b8c1e-9a47-4d06-b5e3-71c0d8f6a924",
        "/usr/local/lib/python3/quickjump_v2/README".lower(),
        "9081726354" * 2,
        f"EXAMPLE{make_fake_secret(BASE64, 30)}",
        "a1" * 11,
    ]
    assert scan_texts(spark, benign_texts) == [[]] * len(benign_texts)
    hex_secret = make_fake_secret(HEX[:16], 40)
    assert scan_texts(spark, [hex_secret]) == [[("hex", 0, 40), ("entropy_hex", 0, 40)]]
    assert scan_texts(spark, [hex_secret], allow_list=[hex_secret]) == [
        [("hex", 0, 40)]
    ]


def test_handles_many_matches_and_long_matches(spark):
    texts = [
        "é token=abcdef " * 30_000,
        make_fake_secret("GHJKLMNPqrstuvwxyz0189+", 60_000),
        "ab-" * 50_000,
    ]
    repeated_spans, long_spans, slug_spans = scan_texts(spark, texts)
    assert repeated_spans == pattern_spans(texts[0])
    assert (long_spans, slug_spans) == ([("entropy_base64", 0, 60_000)], [])


def test_query_finds_secrets_without_python_udfs_or_shuffles(spark, generated):
    result = queries.secrets(spark, str(generated))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", corpus.get_executed_plan(result)
    )
    rows_by_id = corpus.collect_by_id(result)
    assert any(row["n_assign"] for row in rows_by_id.values())
    for document in corpus.stored(generated, "documents"):
        spans, row = pattern_spans(document["text"]), rows_by_id[document["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind in secret_scan.PATTERNS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = secret_scan.scan_secrets(corpus.make_edge_case_documents(spark)).collect()
    assert [(row.secrets, row.label) for row in rows] == [([], "mine")] * len(
        corpus.EDGE_CASE_ROWS
    )
    assert scan_texts(spark, []) == []
