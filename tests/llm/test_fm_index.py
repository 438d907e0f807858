import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm.fm_index import (
    BidirectionalIndex,
    TimestampedIndex,
    append_delimiters,
    build_suffix_array,
)
from playledger.llm.wavelet import WaveletTree
from playledger.llm.words import RaggedArray, sizes_to_offsets
from tests.llm.corpus import levenshtein

symbol_sequences = st.lists(st.integers(1, 3), min_size=1, max_size=7).map(tuple)
hypothesis_settings = settings(max_examples=200, deadline=None, database=None)


def make_runs(sequences):
    values = np.array([symbol for symbols in sequences for symbol in symbols], np.int64)
    return RaggedArray(
        values, sizes_to_offsets([len(symbols) for symbols in sequences])
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9), min_size=1, max_size=200), st.data())
def test_wavelet_tree_counts_match_linear_scan(sequence, data):
    tree = WaveletTree(np.array(sequence), 12)
    low, high = sorted(data.draw(st.integers(0, len(sequence))) for _ in range(2))
    smaller_counts = np.zeros(12, np.int64)
    actual = tree.narrow(
        np.repeat([[low], [high]], 12, axis=1), np.arange(12), smaller_counts
    )
    expected = [
        [
            sum(s < symbol for s in sequence) + sequence[:end].count(symbol)
            for end in (low, high)
        ]
        for symbol in range(12)
    ]
    assert actual.T.tolist() == expected
    assert smaller_counts.tolist() == [
        sum(s < symbol for s in sequence[low:high]) for symbol in range(12)
    ]
    _, symbols, ranges = tree.branches(np.array([[low], [high]]))
    expected_ranges = {symbol: expected[symbol] for symbol in sequence[low:high]}
    assert dict(zip(symbols.tolist(), ranges.T.tolist())) == expected_ranges


def test_wavelet_tree_bits_per_symbol_is_close_to_entropy():
    sequence = np.minimum(np.random.default_rng(0).zipf(1.5, 100_000), 5000)
    probabilities = np.unique(sequence, return_counts=True)[1] / len(sequence)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    assert (
        WaveletTree(sequence, 5001).bits.size / len(sequence)
        < entropy + 1
        < np.log2(5000) / 2
    )


@hypothesis_settings
@given(st.lists(symbol_sequences, min_size=1, max_size=8))
def test_suffixes_are_sorted_up_to_their_delimiters(sequences):
    text = append_delimiters(make_runs(sequences)).values.tolist()
    expected = sorted(
        range(len(text)), key=lambda start: text[start : text.index(0, start) + 1]
    )
    assert build_suffix_array(np.array(text)).tolist() == expected


@hypothesis_settings
@given(
    *[st.lists(st.tuples(symbol_sequences, st.integers(0, 3)), min_size=1, max_size=6)]
    * 2
)
def test_matching_statistics_match_brute_force(indexed, queries):
    def longest_match_length(suffix, date):
        earlier_texts = [
            bytes(symbols) for symbols, indexed_date in indexed if indexed_date < date
        ]
        lengths = range(1, len(suffix) + 1)
        return sum(
            any(bytes(suffix[:length]) in text for text in earlier_texts)
            for length in lengths
        )

    queries = [*queries, ((), 3), ((1, 4, 1), 3)]
    (texts, dates), (query_texts, query_dates) = zip(*indexed), zip(*queries)
    index = TimestampedIndex(make_runs(texts), np.array(dates), 5)
    actual = index.matching_statistics(make_runs(query_texts), np.array(query_dates))
    expected = [
        longest_match_length(s[start:], date)
        for s, date in queries
        for start in range(len(s))
    ]
    assert actual.tolist() == expected


@hypothesis_settings
@given(st.lists(symbol_sequences, min_size=1, max_size=25, unique=True), st.booleans())
def test_search_scheme_finds_each_one_edit_match_with_exact_half_once(
    sequences, from_end
):
    step = -1 if from_end else 1
    exact_lengths = [len(symbols) // 2 for symbols in sequences]
    index = BidirectionalIndex(make_runs(sequences), 4)
    matches = index.one_edit_away(
        np.arange(len(sequences)), np.array(exact_lengths), from_end
    )
    assert sorted(zip(*matches)) == [
        (query_id, target_id)
        for query_id, (query, length) in enumerate(zip(sequences, exact_lengths))
        for target_id, target in enumerate(sequences)
        if query[::step][:length] == target[::step][:length]
        and levenshtein(query, target) == 1
    ]
