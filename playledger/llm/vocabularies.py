"""Tokenize text with public vocabulary files, encoding each distinct word only once."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Sequence
from functools import cache, cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from playledger.llm.words import RaggedArray, as_list, sizes_to_offsets, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 16
_WORDS_PER_CALL = 128
_TEXTS_PER_CALL = 16
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Pre-tokenization pattern that the byte-level vocabularies in rank files apply before BPE merges.
_RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The pattern above overflows the regex engine's stack on very long whitespace runs. This one
# extracts the same piece from such a run so that it can be encoded separately.
_LONG_WHITESPACE_CHARS = 1000
_LONG_WHITESPACE_RE = regex.compile(
    rf"(\p{{White_Space}}{{{_LONG_WHITESPACE_CHARS},}})(?!\P{{White_Space}})"
)

EncodeFn = Callable[[list[str]], Iterable[Sequence[int]]]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class _WordCache:
    """Token id cache for the first words seen. Its flat arrays use a third of a dict's memory."""

    def __init__(self):
        # The empty word never occurs in a text. As a sentinel, it avoids an empty-cache check.
        self._words = pa.array([""], pa.large_string())
        self._hashes = np.zeros(1, np.int64)
        self._rows = np.zeros(1, np.int32)
        self.ids = RaggedArray(np.zeros(0, np.int32), np.zeros(2, np.int64))

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's row index in ``ids``, or 0 on a cache miss."""
        rows = self._rows.take(np.searchsorted(self._hashes, hashes), mode="clip")
        return rows * pc.equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )

    def add(self, words: pa.Array, hashes: np.ndarray, ids: RaggedArray) -> None:
        """Add short words until the cache is full. ``words`` must be sorted by hash.

        Nothing is evicted, because frequent words tend to appear early.
        """
        eligible = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        if len(selected := eligible[: _MAX_CACHED_WORDS - len(self._words)]):
            positions = np.searchsorted(self._hashes, hashes[selected])
            self._hashes = np.insert(self._hashes, positions, hashes[selected])
            self._rows = np.insert(
                self._rows, positions, len(self._words) + np.arange(len(selected))
            )
            self._words = pa.concat_arrays(
                [self._words, words.take(selected).cast(pa.large_string())]
            )
            self.ids = RaggedArray.stack([self.ids, ids.take(selected)])


class Vocabulary:
    """An encoder with a bounded cache of previously encoded words.

    ``fallback_ids`` represent raw bytes rather than whole characters. ``word_start`` is prepended
    to a standalone word so that it is encoded as in running text. Set ``splits_at_spaces`` only if
    a text's token ids are the concatenation of its words' ids and a lone tilde is a single token.
    """

    def __init__(
        self,
        encode: EncodeFn,
        fallback_ids: Iterable[int],
        word_start: str = "",
        splits_at_spaces: bool = False,
    ):
        self._word_start = word_start
        self._encode = encode
        self._memory = _WordCache()
        self._splits_at_spaces = splits_at_spaces
        self.fallback_ids = np.fromiter(fallback_ids, np.int32)

    def _encode_each(self, texts: Sequence[str]) -> RaggedArray:
        id_lists = list(self._encode(list(texts)))
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return RaggedArray(ids, sizes_to_offsets(list(map(len, id_lists))))

    def _encode_new(self, words: Sequence[str]) -> RaggedArray:
        # Encoding the words as one delimited string is much faster than encoding each separately.
        if self._splits_at_spaces:
            ids = self._encode_each([f"~ {' ~ '.join(words)} ~"]).values
            delimiters = np.flatnonzero(ids == ids[0])
            if len(delimiters) == len(words) + 1:
                return RaggedArray(
                    ids[ids != ids[0]], delimiters - np.arange(len(delimiters))
                )
        return self._encode_each([self._word_start + word for word in words])

    def encode_words(self, words: RaggedArray, distinct_words: pa.Array) -> RaggedArray:
        """Return the token ids of each text, encoding every word independently."""
        hashes = np.fromiter(
            map(hash, as_list(distinct_words.cast(pa.large_binary()))), np.int64
        )
        order = np.argsort(hashes)
        cache_rows = self._memory.find(distinct_words.take(order), hashes[order])
        hits = order[cache_rows > 0]
        misses = order[cache_rows == 0]
        encoded = map(
            self._encode_new,
            batched(as_list(distinct_words.take(misses)), _WORDS_PER_CALL),
        )
        token_table = RaggedArray.stack(
            [*encoded, self._memory.ids.take(cache_rows[cache_rows > 0])]
        )
        self._memory.add(distinct_words.take(misses), hashes[misses], token_table)
        table_rows = np.argsort(np.concatenate([misses, hits]))
        return RaggedArray(table_rows[words.values], words.bounds).expand(token_table)

    def encode_texts(self, texts: pa.Array) -> RaggedArray:
        """Return exactly the ids the tokenizer produces for each full text, treating null as empty."""
        if self._splits_at_spaces:
            return self.encode_words(*split_words(texts))
        batches = batched(as_list(texts.fill_null("")), _TEXTS_PER_CALL)
        return RaggedArray.stack(list(map(self._encode_each, batches)))


def _drops_white_space(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether the tokenizer splits on and discards every kind of ASCII whitespace."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        len(token.content.split()) != 1 for token in added_tokens
    ):
        return False

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    samples = ("a", "7", ".")
    return all(
        pre_tokenize(left + space + right) == pre_tokenize(left) + pre_tokenize(right)
        for left in samples
        for right in samples
        for space in (*" \t\n\v\f\r", "  ")
    )


def _load_tokenizer_json(content: bytes) -> Vocabulary:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    decoded_tokens = tokenizer.decode_batch(
        [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    )

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    fallback_ids = (
        token_id
        for token_id, token in enumerate(decoded_tokens)
        if _REPLACEMENT_CHAR in token
    )
    if _drops_white_space(tokenizer) and len(encode(["~"])[0]) == 1:
        return Vocabulary(encode, fallback_ids, splits_at_spaces=True)
    return Vocabulary(encode, fallback_ids, word_start=" ")


def _load_sentencepiece_model(content: bytes) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    fallback_ids = filter(model.is_byte, range(model.get_piece_size()))
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), fallback_ids)


def _load_tiktoken_file(content: bytes) -> Vocabulary:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    @cache
    def get_whitespace_encoding() -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> list[int]:
        if len(text) < _LONG_WHITESPACE_CHARS:
            return encoding.encode_ordinary(text)
        parts = enumerate(_LONG_WHITESPACE_RE.split(text))
        encoded = (
            (get_whitespace_encoding() if i % 2 else encoding).encode_ordinary(part)
            for i, part in parts
        )
        return list(chain.from_iterable(encoded))

    fallback_ids = (
        ranks[token]
        for token in ranks
        if _REPLACEMENT_CHAR in token.decode(errors="replace")
    )
    return Vocabulary(lambda texts: map(encode, texts), fallback_ids, word_start=" ")


_READERS = {
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece_model,
    ".tiktoken": _load_tiktoken_file,
}


class VocabularyFile:
    """A tokenizers, SentencePiece or tiktoken file, read eagerly and parsed lazily on first use."""

    def __init__(self, path: str):
        self._open = _READERS[Path(path).suffix]
        self._content = Path(path).read_bytes()

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return self._open(self._content)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[VocabularyFile]:
    """Broadcast a vocabulary file. Workers keep it loaded for as long as their tasks use it."""
    return spark.sparkContext.broadcast(VocabularyFile(path))
