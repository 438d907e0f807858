import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm import packing, queries
from playledger.llm.vocabularies import VocabularyFile, vocabulary_path
from tests.llm import corpus

WORD_VOCAB_PATH = vocabulary_path("word_bpe_49k.json")
WORD_VOCAB_FILE = VocabularyFile(WORD_VOCAB_PATH)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(WORD_VOCAB_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \t\n\r\x0b\x0c\x1c\x85\xa0'sΣ́İ7.~", "<|endoftext|>", "'ll"]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(ids_of, texts):
    encoded = WORD_VOCAB_FILE.vocabulary.encode_texts(pa.array(texts))
    assert [encoded[row].tolist() for row in range(len(texts))] == list(
        map(ids_of, texts)
    )


def test_whitespace_preserving_vocabulary_encodes_full_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\nand a break "
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert (
        VocabularyFile(path).vocabulary.encode_texts(pa.array([text]))[0].tolist()
        == expected
    )


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    sequences = packing.OpenSequences(20)
    gaps = []

    def sum_of_squares(sequence_id, length):
        gap_counts = Counter(
            gap - length * (i == sequence_id) for i, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length in (rng.choice([2, 3, 5, 11, 13, 14, 20]) for _ in range(400)):
        candidate_costs = [
            sum_of_squares(sequence_id, length)
            for sequence_id, gap in enumerate(gaps)
            if gap >= length
        ]
        sequence_id, offset = sequences.place(length)
        if candidate_costs:
            assert sum_of_squares(sequence_id, length) == min(candidate_costs)
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_query_splits_correctly_and_packs_with_minimal_padding(
    spark, generated, ids_of
):
    pieces = corpus.collect_records(queries.packed_pieces(spark, str(generated)))
    expected = []
    for document in corpus.stored(generated, "documents"):
        token_ids = np.array([*ids_of(document["text"]), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (document["doc_id"], piece_index, start, len(chunk), zlib.crc32(chunk))
            )
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        assert_gapless(pieces, 4096)
        <= 1.005 * sum(p["length"] for p in pieces) / 4096 + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(shuffling, ids_of):
    pieces = packing.tokenize_and_split(
        corpus.make_edge_case_documents(shuffling),
        WORD_VOCAB_PATH,
        end_id=1,
        capacity=500,
    )
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "'mine' AS offset"), shards=3, capacity=500
    )
    sequences = corpus.collect_by_id(packing.assemble_sequences(packed), "sequence_id")
    actual = Counter()
    for piece in corpus.collect_records(packed):
        token_ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")[
            piece["offset"] :
        ]
        actual[
            piece["doc_id"], piece["start"], *token_ids[: piece["length"]].tolist()
        ] += 1
    tokenized_documents = [
        (row[0], [*ids_of(row[1]), 1]) for row in corpus.EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, start, *token_ids[start : start + 500])
        for doc_id, token_ids in tokenized_documents
        for start in range(0, len(token_ids), 500)
    )
    assert_gapless(corpus.collect_records(packed), 500)


def test_placement_does_not_depend_on_partitioning(spark):
    documents = corpus.make_documents(
        spark, [" ".join(["a"] * (n % 9)) for n in range(200)]
    )
    results = [
        sorted(
            packing.pack_pieces(
                packing.tokenize_and_split(df, WORD_VOCAB_PATH, 1, 16), 4, 16
            ).collect()
        )
        for df in (documents, documents.repartition(5))
    ]
    assert results[0] == results[1]


def test_empty_input_returns_no_pieces(spark):
    empty_df = corpus.make_documents(spark, [])
    pieces = packing.tokenize_and_split(empty_df, WORD_VOCAB_PATH, 1)
    assert (
        packing.pack_pieces(pieces, packing.compute_shard_count(empty_df)).collect()
        == []
    )
