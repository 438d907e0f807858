import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import key_blocks, line_dedup, queries, segments, tasks
from playledger.llm.edit_distance import (
    EditDistanceMatcher,
    EditTolerance,
    edit_distance_lower_bound,
    char_histograms,
)
from tests import compare
from tests.llm import corpus


def levenshtein(left, right):
    """Compute the edit distance from the full dynamic programming table, row by row."""
    code_points = np.array(list(map(ord, right)))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for i, char in enumerate(left, 1):
        cells = np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        row = np.minimum.accumulate(np.append(i, cells) - offsets) + offsets
    return int(row[-1])


def apply_random_edits(text, edits, rng):
    for _ in range(edits):
        pos = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", "a", "é", "\U0001f600"])
        text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
    return text


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("ab\0é", min_size=1, max_size=12), min_size=2, max_size=5))
def test_banded_matcher_agrees_with_full_levenshtein(strings):
    left, right, edits = np.indices((len(strings), len(strings), 9)).reshape(3, -1)
    distances = np.array([[levenshtein(a, b) for b in strings] for a in strings])
    actual = EditDistanceMatcher(pa.array(strings)).within(left, right, edits)
    assert (actual == (distances[left, right] <= edits)).all()


@pytest.mark.parametrize("length", [70, 700, 3000, 9000])
def test_banded_matcher_is_exact_at_threshold_for_any_band_width(length):
    rng = random.Random(length)
    text = "".join(rng.choices("abc", k=length))
    variants = [
        apply_random_edits(text, length // divisor, rng) for divisor in (9, 20, 60)
    ]
    matcher = EditDistanceMatcher(pa.array([text, *variants]))
    indices = np.arange(1, 4)
    distances = np.array([levenshtein(text, variant) for variant in variants])
    assert matcher.within(indices, 0 * indices, distances).all()
    assert not matcher.within(indices, 0 * indices, distances - 1).any()


def assert_passes_all_filters(text, variant, tolerance, edits):
    pair = pa.array([text, variant])
    left_keys, right_keys = (
        segments.segment_keys(pair[n : n + 1], tolerance) for n in range(2)
    )
    indexed_hashes = {
        *left_keys.hashes[left_keys.is_segment],
        *right_keys.hashes[right_keys.is_segment],
    }
    assert indexed_hashes & set(left_keys.hashes) & set(right_keys.hashes)
    width = min(
        len(line) // (tolerance.reach(len(line)) + 1) for line in (text, variant)
    )
    rows, hashes, is_segment = segments.rare_segment_keys(pair, tolerance, width)
    assert all(
        set(hashes[(rows == n) & is_segment]) & set(hashes[rows != n]) for n in range(2)
    )
    matcher = EditDistanceMatcher(pair)
    match_args = np.array([[0], [1], [edits]])
    assert len(matcher.may_be_within(*match_args)) and matcher.within(*match_args)


@pytest.mark.parametrize("edits", range(5))
def test_filters_keep_pairs_within_fixed_tolerance(edits):
    rng = random.Random(edits)
    for _ in range(1000):
        text = "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(15, 60)))
        assert_passes_all_filters(
            text, apply_random_edits(text, edits, rng), EditTolerance(edits), edits
        )


@pytest.mark.parametrize("edits, percent", [(2, 5), (0, 5), (8, 3), (2, 25)])
def test_filters_keep_pairs_at_relative_tolerance_boundary(edits, percent):
    rng = random.Random(percent)
    tolerance = EditTolerance(edits, percent)
    for _ in range(300):
        length = rng.randrange(20, rng.choice([90, 300, 2000]))
        text = variant = "".join(rng.choices("abcdefghijklmnop", k=length))
        edit_ops = rng.choice(
            [[("", 1)], [("é", 1)], [("é", 0)], [("", 1), ("é", 1), ("é", 0)]]
        )
        num_edits = (
            tolerance.reach(length)
            if edit_ops == [("é", 0)]
            else tolerance.allowed(length)
        )
        # Spread the edits out so that they alter as many segments as possible.
        for segment in sorted(
            rng.sample(range(num_edits + 1), num_edits), reverse=True
        ):
            pos, (replacement, num_deleted) = (2 * segment + 1) * length // (
                2 * num_edits + 2
            ), rng.choice(edit_ops)
            variant = variant[:pos] + replacement + variant[pos + num_deleted :]
        assert num_edits <= tolerance.allowed(max(length, len(variant)))
        assert_passes_all_filters(text, variant, tolerance, num_edits)


def test_removes_long_lines_within_five_percent_edit_distance(spark):
    # The lines and their corruptions are synthetic test data.
    first, second, third = (
        " ".join(corpus.generate_words(300, seed))[:1000] for seed in range(3)
    )
    originals = [corpus.PROSE, first, second, third]
    near_duplicates = [
        corpus.PROSE.replace("harbour", "village"),
        first.replace("w", "#", 50),
        third[50:],
    ]
    over_threshold = second.replace("w", "#", 51)
    documents = corpus.make_documents(
        spark, ["\n".join(originals), "\n".join([*near_duplicates, over_threshold])]
    )
    rows_by_id = corpus.collect_by_id(line_dedup.remove_repeated_lines(documents))
    assert rows_by_id[0]["text"] == "\n".join(originals)
    assert (rows_by_id[1]["text"], rows_by_id[1]["n_near_removed"]) == (
        over_threshold,
        3,
    )


def test_deduplicates_large_group_of_long_templated_lines_exactly(spark, monkeypatch):
    monkeypatch.setattr(line_dedup._EarlierLineComparator, "crowd_blocks", 1)
    rng = random.Random(0)
    suffixes = ["".join(rng.choices("0123", k=rng.randint(9, 12))) for _ in range(120)]
    line_parts = [(corpus.PROSE[:70], suffix) for suffix in suffixes[:70]]
    line_parts += [(corpus.PROSE[-230:], suffix * 3) for suffix in suffixes[70:]]
    expected = [
        prefix + suffix
        for i, (prefix, suffix) in enumerate(line_parts)
        if not any(
            20 * levenshtein(suffix, other_suffix)
            <= len(prefix) + max(len(suffix), len(other_suffix))
            for other_prefix, other_suffix in line_parts[:i]
            if other_prefix == prefix
        )
    ]
    documents = corpus.make_documents(spark, ["\n".join(map("".join, line_parts))])
    (row,) = line_dedup.remove_repeated_lines(documents, block_texts=1).collect()
    assert row.text.split("\n") == expected


@pytest.mark.parametrize("opening, varying", [(30, 12), (240, 60), (900, 300)])
def test_rare_segment_keys_yield_few_candidate_pairs_for_templated_lines(
    opening, varying
):
    rng = random.Random(0)
    tolerance = EditTolerance(2, 5)
    num_lines = 1000
    alphabet = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    template = (corpus.PROSE * 3)[:opening]
    lines = pa.array(
        [template + "".join(rng.choices(alphabet, k=varying)) for _ in range(num_lines)]
    )
    width = segments.choose_segment_width(lines[:64], tolerance, widest=13)
    _, hashes, is_segment = segments.rare_segment_keys(lines, tolerance, width)
    _, _, key_indices, key_counts = np.unique_all(hashes)
    assert (key_counts[key_indices[is_segment]] - 1).sum() < num_lines * num_lines / 100


def test_skewed_key_is_salted_across_tasks_without_losing_matches():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 200_000, np.uint64)
    hashes[::2] = hashes[-1]
    hashes[1] = hashes[-3]
    owners = np.cumsum(rng.choice([1, 300, 2**40], len(hashes)))
    # The last partition contains the hot key only once, so it cannot detect the skew locally.
    partitions = np.split(
        np.arange(len(hashes)), [*range(10_000, 200_000, 10_000), 199_999]
    )
    packed = (
        key_blocks.pack_keys(segments.SegmentKeys(owners[p], hashes[p], p > 0), 16)
        for p in partitions
    )
    blocks = pa.concat_batches([block for partition in packed for block in partition])
    shuffle_keys = list(zip(blocks["bucket"].to_pylist(), blocks["salt"].to_pylist()))
    task_inputs = [
        blocks.filter([key == task_key for key in shuffle_keys])
        for task_key in set(shuffle_keys)
    ]
    assert (
        max(batch["marks"].nbytes for batch in task_inputs)
        < blocks["marks"].nbytes / 20
    )

    matches = [
        row
        for batch in task_inputs
        for rows in key_blocks.match([batch])
        for row in rows.to_pylist()
    ]
    hot_matches = {(row["key"], row["owner"]) for row in matches if row["is_frequent"]}
    hot_key = min(hot_matches)[0]
    assert hot_matches == {
        (hot_key, owner) for owner in owners[hashes == hashes[0]].tolist()
    }
    assert {"key": owners[1], "owner": owners[-3], "is_frequent": False} in matches


def test_bucket_overflow_flushes_hot_keys_without_losing_owners():
    hashes = np.array([7, 8, 9], np.uint64)
    partitions = [
        segments.SegmentKeys(np.full(3, n), hashes + [0, 2 * n, 0], hashes < 9)
        for n in range(300)
    ]
    partitions = [
        partition._replace(hashes=partition.hashes.astype(np.uint64))
        for partition in partitions
    ]
    blocks = [
        block
        for partition in partitions
        for block in key_blocks.pack_keys(partition, 1)
    ]
    batches = list(key_blocks.match(blocks, bucket_keys=50))
    assert max(batch.num_rows for batch in batches) < 150
    owners = {
        row["owner"]
        for batch in batches
        for row in batch.to_pylist()
        if row["key"] == 7
    }
    assert owners == set(range(300))


def brute_force_line_dedup(texts, edits, min_chars):
    def is_near_duplicate(line, other):
        lengths = sorted((len(line), len(other)))
        max_edits = max(edits, lengths[1] // 20)
        passes_length_filter = (
            lengths[0] >= min_chars and lengths[1] - lengths[0] <= max_edits
        )
        passes_char_filter = len(set(line) ^ set(other)) <= 2 * max_edits
        return (
            passes_length_filter
            and passes_char_filter
            and levenshtein(line, other) <= max_edits
        )

    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        retained_lines, num_exact, num_near = [], 0, 0
        for line in text.split("\n"):
            if line in seen:
                num_exact += 1
            elif line.strip() and any(is_near_duplicate(line, other) for other in seen):
                num_near += 1
            else:
                retained_lines.append(line)
            seen |= {line} if line.strip() else set()
        results.append((doc_id, num_exact, num_near, "\n".join(retained_lines)))
    return results


@pytest.mark.parametrize(
    "session, edits, block_texts",
    [("spark", 2, 1000), ("spark", 2, 1), ("spark", 3, 5), ("shuffling", 1, 20)],
)
def test_dedup_matches_brute_force(request, session, edits, block_texts):
    rng = random.Random(edits)
    base_lines = [
        " ".join(corpus.generate_words(rng.randrange(1, 7), seed)) for seed in range(25)
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randrange(5), rng)
        for _ in range(250)
    ]
    lines += [f"Posted by user {rng.randrange(10**5):05}" for _ in range(100)] + [
        "",
        " ",
    ] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    documents = corpus.make_documents(request.getfixturevalue(session), texts)
    result = line_dedup.remove_repeated_lines(documents, edits, 12, block_texts)
    rows = compare.collect_rows(
        result.select("doc_id", "n_exact_removed", "n_near_removed", "text")
    )
    assert sorted(rows) == brute_force_line_dedup(texts, edits, 12)


def test_dedup_matches_brute_force_near_threshold_across_line_lengths(spark):
    rng, lines = random.Random(5), []
    for length in np.geomspace(20, 2000, 24).astype(int):
        base_line = " ".join(corpus.generate_words(500, int(length), stock=30))[:length]
        lines += [
            apply_random_edits(base_line, rng.randrange(length // 11 + 2), rng)
            for _ in range(5)
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = line_dedup.remove_repeated_lines(corpus.make_documents(spark, texts))
    rows = compare.collect_rows(
        result.select("doc_id", "n_exact_removed", "n_near_removed", "text")
    )
    assert sorted(rows) == brute_force_line_dedup(texts, 2, 20)


def test_histogram_lower_bound_never_exceeds_edit_distance():
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices("aaaaaab é!", k=rng.choice([12, 40, 600])))
        variant = apply_random_edits(text, rng.randrange(9), rng) + "a" * rng.choice(
            [0, 0, 128, 300]
        )
        histograms = char_histograms(pa.array([text, variant])).to_pylist()
        left, right = (np.frombuffer(row, np.uint8)[None] for row in histograms)
        assert edit_distance_lower_bound(
            left, right, abs(len(text) - len(variant))
        ) <= levenshtein(text, variant)


@pytest.mark.parametrize("lengths", [range(20, 400), [80], [30, 31, 5000]])
def test_planned_passes_group_similar_lengths_and_limit_shuffle_size(lengths):
    tolerance = EditTolerance(2, 5)
    length_classes = [(length, 2**40) for length in lengths]
    passes = line_dedup._plan_passes(length_classes, tolerance)
    assert max(
        search_pass.chars / search_pass.turns for search_pass in passes
    ) < 0.4 * 2**40 * len(length_classes)
    for longer in range(1, 6000):
        shorter = longer - tolerance.allowed(longer)
        assert any(
            search_pass.shortest <= shorter and longer <= search_pass.longest
            for search_pass in passes
        )


@pytest.mark.parametrize("same_length", [False, True])
def test_multi_pass_search_matches_brute_force(spark, monkeypatch, same_length):
    # The lines and their corruptions are synthetic test data.
    rng = random.Random(7)
    original_search = line_dedup.groups_by_shared_segments
    fractions = []
    base_lines = [
        " ".join(corpus.generate_words(40, seed))[: 60 + seed] for seed in range(20)
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randrange(4), rng)
        for _ in range(90)
    ]
    lines = [line[:50] if same_length else line for line in lines]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]

    def search_spy(lines_df, keys, expected, scratch, turns):
        fractions.append(lines_df.count() / turns / len(set(lines)))
        return original_search(lines_df, keys, expected, scratch, turns)

    monkeypatch.setattr(line_dedup, "groups_by_shared_segments", search_spy)
    monkeypatch.setattr(line_dedup, "PASS_CHARS", sum(map(len, set(lines))) - 1)
    result = line_dedup.remove_repeated_lines(corpus.make_documents(spark, texts))
    rows = compare.collect_rows(
        result.select("doc_id", "n_exact_removed", "n_near_removed", "text")
    )
    assert sorted(rows) == brute_force_line_dedup(texts, 2, 20)
    assert max(fractions) < 0.75


def test_lines_sharing_only_a_prefix_are_pruned_before_verification(spark, monkeypatch):
    rng = random.Random(3)
    original_verify = line_dedup._EarlierLineComparator.verify
    verified_lines = []
    suffixes = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(30)
    )
    lines = [corpus.PROSE[:60] + suffix for suffix in suffixes]

    def verify_spy(self, members, items, *args):
        verified_lines.extend(row.line for row in items.collect())
        return original_verify(self, members, items, *args)

    monkeypatch.setattr(line_dedup._EarlierLineComparator, "verify", verify_spy)
    documents = corpus.make_documents(spark, ["\n".join([*lines, lines[4] + "!"])])
    (row,) = line_dedup.remove_repeated_lines(documents).collect()
    assert (row.text.split("\n"), sorted(verified_lines)) == (lines, [4, 30])


def test_query_returns_unique_lines_and_consistent_removal_counts(spark, generated):
    rows_by_id = corpus.collect_by_id(queries.deduplicated_lines(spark, str(generated)))
    output_lines = [
        line
        for row in rows_by_id.values()
        for line in row["text"].split("\n")
        if line.strip()
    ]
    assert len(output_lines) == len(set(output_lines))
    input_lines = [
        line
        for row in corpus.stored(generated, "documents")
        for line in row["text"].split("\n")
    ]
    distinct_lines = {line for line in input_lines if line.strip()}
    assert len(distinct_lines) - len(output_lines) == sum(
        row["n_near_removed"] for row in rows_by_id.values()
    )


def test_handles_edge_case_rows(spark):
    documents = corpus.make_edge_case_documents(spark)
    result = line_dedup.remove_repeated_lines(documents)
    expected = [
        (i, "" if i == 2 else text, int(i == 2), 0, "mine")
        for i, text, *_ in corpus.EDGE_CASE_ROWS
    ]
    rows = result.select(
        "doc_id", "text", "n_exact_removed", "n_near_removed", "removal"
    ).collect()
    assert compare.sort_rows(rows) == compare.sort_rows(expected)
    deduplicated = line_dedup.drop_repeated_lines(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [
        0,
        1,
        1,
        6,
        7,
        7,
    ]


def test_deduplicates_many_identical_lines_to_one(spark):
    documents = corpus.make_documents(
        spark, ["\n".join(["the same line, over and over"] * 100_000)]
    )
    (row,) = line_dedup.remove_repeated_lines(documents).collect()
    assert (row.text, row.n_exact_removed) == ("the same line, over and over", 99_999)


def test_lines_sharing_frequent_and_rare_segments_do_not_self_match(spark):
    suffixes = (" ".join(corpus.generate_words(60, seed)) for seed in range(3))
    text = "\n".join(f"{corpus.PROSE} {'la ' * 900}{suffix}" for suffix in suffixes)
    (row,) = line_dedup.remove_repeated_lines(
        corpus.make_documents(spark, [text])
    ).collect()
    assert row.text == text


def test_empty_input_returns_no_rows(spark):
    assert (
        line_dedup.remove_repeated_lines(corpus.make_documents(spark, [])).collect()
        == []
    )


def test_preserves_session_config(spark):
    session = spark.newSession()
    config_keys = (tasks._BATCH_BYTES_SETTING, tasks._CLEANUP_SETTING)
    before = list(map(session.conf.get, config_keys))
    line_dedup.remove_repeated_lines(
        corpus.make_documents(session, ["no keys", " " * 30])
    )
    assert list(map(session.conf.get, config_keys)) == before
