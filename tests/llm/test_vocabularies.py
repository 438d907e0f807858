import base64
from pathlib import Path

import pyarrow as pa
import tiktoken

from playledger.llm import vocabularies


def test_token_ids_match_tiktoken_for_long_whitespace_runs():
    texts = [
        f"one{whitespace * 1500}{suffix}"
        for whitespace in (" ", "\n", " \xa0\n")
        for suffix in ("", "two")
    ]
    for path in Path(vocabularies.vocabulary_path("")).glob("*.tiktoken"):
        entries = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        pattern = vocabularies._RANK_FILE_PATTERN
        reference = tiktoken.Encoding(
            "x", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        vocabulary = vocabularies.VocabularyFile(str(path)).vocabulary
        actual = vocabulary.encode_texts(pa.array(texts))
        assert [actual[n].tolist() for n in range(6)] == list(
            map(reference.encode_ordinary, texts)
        )
