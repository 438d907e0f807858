"""Quality filters based on tokenizer fertility: how efficiently public vocabularies encode a text.

Prose averages a few characters per token, rarely needs byte fallback, and has high token entropy.
All-caps text, symbol runs, tables, broken encodings and repetition each fail one of those checks.
Normal ranges depend on the script and the language, so the thresholds do too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when

from playledger.llm.columns import bind_once, quoted_col, with_struct_fields
from playledger.llm.tasks import make_text_udf
from playledger.llm.vocabularies import (
    Vocabulary,
    broadcast_vocabulary,
    vocabulary_path,
)
from playledger.llm.words import RaggedArray, as_list, code_points, split_words

VOCABULARY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityBounds:
    """Quality metric thresholds for prose in a given script or language."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_relative_entropy: float


OTHER_SCRIPT = "Other"
SCRIPT_BOUNDS = {
    "Latin": QualityBounds(1.3, 6.0, 0.25, 0.87),
    "Cyrillic": QualityBounds(1.3, 6.0, 0.15, 0.8),
    "Greek": QualityBounds(0.8, 5.0, 0.25, 0.65),
    "Arabic": QualityBounds(0.7, 5.0, 0.4, 0.65),
    "Hebrew": QualityBounds(0.7, 5.0, 0.4, 0.65),
    "Devanagari": QualityBounds(0.4, 4.0, 0.8, 0.55),
    "Thai": QualityBounds(0.5, 4.0, 0.6, 0.6),
    "Hangul": QualityBounds(0.4, 3.0, 0.7, 0.65),
    "Han": QualityBounds(0.4, 3.0, 0.7, 0.65),
    "Hiragana": QualityBounds(0.5, 3.0, 0.6, 0.65),
    "Katakana": QualityBounds(0.5, 3.0, 0.6, 0.65),
    # Other scripts are encoded with byte fallback regardless of text quality.
    OTHER_SCRIPT: QualityBounds(0.2, 6.0, 1.0, 0.3),
}
LANGUAGE_BOUNDS = {
    "en": QualityBounds(1.9, 6.0, 0.05, 0.89),
    "de": QualityBounds(1.9, 6.0, 0.05, 0.89),
    "es": QualityBounds(1.75, 6.0, 0.05, 0.89),
    "fr": QualityBounds(1.7, 6.0, 0.05, 0.89),
}

_SCRIPTS = tuple(SCRIPT_BOUNDS)
# Entropy grows with text length and then saturates. Relative entropy normalizes it by a baseline
# whose effective vocabulary size starts near the token count and approaches this value.
_BASELINE_VOCABULARY_SIZE = 128
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_token double, fallback_share double, token_entropy double, "
    "relative_entropy double"
)
_METRIC_NAMES = [field_ddl.split()[0] for field_ddl in _METRICS_SCHEMA.split(",")]


@cache
def _get_script_index(point: int) -> int:
    """Return the index of a code point's script in ``_SCRIPTS``, or -1 if it is not a letter."""
    if not chr(point).isalpha():
        return -1
    matches = (
        regex.match(rf"\p{{Script={name}}}", chr(point)) for name in _SCRIPTS[:-1]
    )
    return next(
        (index for index, match in enumerate(matches) if match), len(_SCRIPTS) - 1
    )


def _detect_dominant_scripts(words: RaggedArray, distinct_words: pa.Array) -> pa.Array:
    """Return the script with the most letters in each text, or null if it has no letters."""
    chars = code_points(distinct_words)
    codes, distinct_points = pd.factorize(chars.values)
    scripts = np.array(
        [_get_script_index(point) for point in distinct_points.tolist()], int
    )
    letter_counts = np.zeros((len(_SCRIPTS), len(words)), np.int64)
    for script in np.unique(scripts[scripts >= 0]):
        letter_counts[script] = words.sums(
            chars.sums((scripts == script)[codes])[words.values]
        )
    return pa.array(_SCRIPTS).take(
        pa.array(letter_counts.argmax(axis=0), mask=~letter_counts.any(axis=0))
    )


def _count_repeated_words(words: RaggedArray, n_distinct_words: int) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    rows = words.rows
    starts = np.flatnonzero(rows[: 1 - REPEAT_WINDOW] == rows[REPEAT_WINDOW - 1 :])
    ngram_ids = rows[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * n_distinct_words + words.values[starts + offset]
        )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.sums(is_repeated)


def _count_duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_fertility(
    vocabulary: Vocabulary,
    words: RaggedArray,
    distinct_words: pa.Array,
    char_counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each text's characters per token, fallback share, entropy and relative entropy."""
    tokens = vocabulary.encode_words(words, distinct_words)
    n_tokens = np.maximum(tokens.sizes, 1)
    n_fallbacks = tokens.sums(
        np.isin(tokens.values, vocabulary.fallback_ids, kind="table")
    )
    row_token_keys, counts = np.unique(
        tokens.rows << 32 | tokens.values, return_counts=True
    )
    weighted_log_counts = np.bincount(
        row_token_keys >> 32, counts * np.log2(counts), len(tokens)
    )
    entropy = np.maximum(np.log2(n_tokens) - weighted_log_counts / n_tokens, 0)
    baseline_entropy = np.log2(
        np.maximum(
            n_tokens
            * _BASELINE_VOCABULARY_SIZE
            / (n_tokens + _BASELINE_VOCABULARY_SIZE),
            2,
        )
    )
    return (
        char_counts / n_tokens,
        n_fallbacks / n_tokens,
        entropy,
        entropy / baseline_entropy,
    )


def _compute_metrics(texts: pa.Array, vocabularies: Sequence[Vocabulary]) -> pa.Array:
    words, distinct_words = split_words(texts)
    char_counts = words.sums(pc.utf8_length(distinct_words).to_numpy()[words.values])
    symbol_counts = words.sums(
        pc.count_substring_regex(distinct_words, SYMBOL_PATTERN).to_numpy()[
            words.values
        ]
    )
    dup_line_counts = np.array(
        [_count_duplicate_lines(text) for text in as_list(texts.cast(pa.binary()))],
        np.int64,
    )
    fertility_metrics = [
        _compute_fertility(vocabulary, words, distinct_words, char_counts)
        for vocabulary in vocabularies
    ]
    columns = [
        words.sizes,
        char_counts,
        symbol_counts,
        dup_line_counts,
        _count_repeated_words(words, len(distinct_words)),
    ]
    columns.append(_detect_dominant_scripts(words, distinct_words))
    columns += [
        pa.array(mean, mask=words.sizes == 0)
        for mean in np.mean(fertility_metrics, axis=0)
    ]
    return pa.StructArray.from_arrays(columns, _METRIC_NAMES)


def _build_metrics_column(
    documents_df: DataFrame, vocabulary_paths: Sequence[str]
) -> Column:
    spark = documents_df.sparkSession
    paths = vocabulary_paths or map(vocabulary_path, VOCABULARY_FILES)
    broadcasts = [broadcast_vocabulary(spark, path) for path in paths]

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        return _compute_metrics(
            texts, [broadcast.value.vocabulary for broadcast in broadcasts]
        )

    metrics_udf = make_text_udf(
        spark, compute_batch_metrics, f"struct<{_METRICS_SCHEMA}>"
    )
    return metrics_udf(col("text").cast("string"))


def _lookup_bounds(key: Column, bounds_by_key: Mapping[str, QualityBounds]) -> Column:
    lookup_expr = lit(None)
    for name, bounds in bounds_by_key.items():
        fields = (
            lit(float(limit)).alias(field_name)
            for field_name, limit in asdict(bounds).items()
        )
        lookup_expr = when(key == name, struct(*fields)).otherwise(lookup_expr)
    return lookup_expr


@dataclass(frozen=True)
class QualityRules:
    """Quality filter configuration: vocabulary files (default ``VOCABULARY_FILES``) and bounds.

    A text fails the base rules if it is too short (including null or empty) or mostly repetitive.
    Otherwise its metrics must fall within the applicable bounds, inclusive. Latin-script text uses
    the bounds for the language in ``language_column``. Any other text, or text whose language is
    null or has no bounds, uses the bounds for its script.
    """

    vocabularies: Sequence[str] = ()
    language_column: str | None = "lang"
    language_bands: Mapping[str, QualityBounds] = field(
        default_factory=LANGUAGE_BOUNDS.copy
    )
    script_bands: Mapping[str, QualityBounds] = field(
        default_factory=SCRIPT_BOUNDS.copy
    )

    def first_broken(self, metrics: Column) -> Column:
        """Return the name of the first rule that the ``metrics`` struct fails, or null if all pass."""
        script = metrics["script"]
        n_words = metrics["n_words"]
        language = (
            quoted_col(self.language_column) if self.language_column else lit(None)
        )
        language = when(script == "Latin", lower(language.cast("string")))
        bounds = coalesce(
            _lookup_bounds(language, self.language_bands),
            _lookup_bounds(script, {**SCRIPT_BOUNDS, **self.script_bands}),
        )
        return (
            when(n_words < MIN_WORDS, "too_short")
            .when(
                100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words,
                "repetitive",
            )
            .when(script.isNull(), "no_letters")
            .when(
                metrics["fallback_share"] > bounds["max_fallback_share"],
                "byte_fallback",
            )
            .when(
                metrics["chars_per_token"] < bounds["min_chars_per_token"],
                "short_tokens",
            )
            .when(
                metrics["chars_per_token"] > bounds["max_chars_per_token"],
                "long_tokens",
            )
            .when(
                metrics["relative_entropy"] < bounds["min_relative_entropy"],
                "low_entropy",
            )
        )


def evaluate_quality(
    documents_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and rule results for each full ``text``, in one pass without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and
      ``SYMBOL_PATTERN`` matches.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: words in a word trigram that occurs more than once in the text.
    - ``script``: the dominant script, with ties going to the first listed; null without letters.
    - ``chars_per_token``, ``fallback_share``, ``token_entropy`` (bits), ``relative_entropy``: means
      over the vocabularies; null without words. Words are encoded separately, ignoring layout.
    - ``reason``: the first failed rule, or null.
    - ``base_failed``, ``kept``: whether a base rule failed, and whether all rules passed.

    A null text has no words. Rows are evaluated independently, regardless of id. The new columns
    replace any with the same names, and all others are preserved. Empty input produces empty output.
    """
    metrics_df = with_struct_fields(
        documents_df, _build_metrics_column(documents_df, rules.vocabularies)
    )
    evaluated_df = metrics_df.withColumn(
        "reason", rules.first_broken(struct(*_METRIC_NAMES))
    )
    base_failed = coalesce(col("reason").isin("too_short", "repetitive"), lit(False))
    return evaluated_df.withColumns(
        {"base_failed": base_failed, "kept": col("reason").isNull()}
    )


def drop_low_quality(
    documents_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    metrics = _build_metrics_column(documents_df, rules.vocabularies)
    return documents_df.where(bind_once(metrics, rules.first_broken).isNull())
