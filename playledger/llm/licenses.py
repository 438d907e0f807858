"""Detect license texts and notices anywhere in a document by fuzzy matching against templates.

Texts are normalized to lowercase alphanumeric words and compared as sets of word bigrams using the
Dice coefficient ``2 |A & B| / (|A| + |B|)``. To reach a score of ``t`` against a template with ``n``
bigrams, a span must share at least ``n * t / (2 - t)`` and contain at most ``n * (2 - t) / t``. The
first bound prunes nearly all templates for a document, and the second limits the span size.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from playledger.llm.columns import with_struct_fields
from playledger.llm.license_templates import TEMPLATES, LicenseTemplate
from playledger.llm.tasks import make_text_udf
from playledger.llm.words import RaggedArray, sizes_to_offsets, split_words

THRESHOLD = 0.8

_EPSILON = 1e-9
_MARGIN = 3
_MATCH_FIELDS = (
    "license: string, category: string, dice: double, first_word: long, end_word: long"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "dice": pa.float64(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


def split_normalized_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Tokenize like ``split_words``, lowercase, strip punctuation and map "licence" to "license"."""
    words, vocabulary = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pN]+", " "
    )
    parts, vocabulary = split_words(
        pc.replace_substring(normalized, "licenc", "licens")
    )
    return words.expand(parts), vocabulary


def _encode_bigrams(words: RaggedArray) -> RaggedArray:
    """Pack each pair of adjacent word IDs into a 64-bit integer."""
    word_ids = words.values.astype(np.int64)
    has_next = np.ones(len(word_ids), bool)
    has_next[words.bounds[1:][words.sizes > 0] - 1] = False
    return RaggedArray(word_ids << 32 | np.roll(word_ids, -1), words.bounds).where(
        has_next
    )


class TemplateMatcher:
    """Match texts against license templates using an inverted index of word bigrams."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be in (0, 1]")
        self._templates = templates
        self._threshold = threshold - _EPSILON
        phrases = [phrase for template in templates for phrase in template.required]
        texts = [
            *(template.text for template in templates),
            *phrases,
            " ".join("123456789"),
        ]
        words, self._words = split_normalized_words(pa.array(texts, pa.string()))
        encoded_phrases = [
            words[row].tolist() for row in range(len(templates), len(texts))
        ]
        self._phrases = dict(zip(phrases, encoded_phrases))
        self._minor_versions = set(encoded_phrases[-1])
        bigrams = _encode_bigrams(words.take(np.arange(len(templates))))
        if not len(bigrams) or not bigrams.sizes.all():
            raise ValueError("templates are needed, each of two words or more")
        self._sets = [
            np.unique(bigrams[template_id]) for template_id in range(len(bigrams))
        ]
        sizes = np.array([len(bigram_set) for bigram_set in self._sets])
        ratio = self._threshold / (2 - self._threshold)
        self._least_shared = np.ceil(sizes * ratio)
        self._most_pairs = (sizes / ratio).astype(int)

        # For each template, the IDs of longer templates for the same license that start with it.
        self._wholes = [
            {
                template_id
                for template_id, template in enumerate(templates)
                if template.license == prefix.license
                and template.text.startswith(f"{prefix.text} ")
            }
            for prefix in templates
        ]

        all_bigrams = RaggedArray(np.concatenate(self._sets), sizes_to_offsets(sizes))
        self._pairs, counts = np.unique(all_bigrams.values, return_counts=True)
        self._holders = RaggedArray(
            all_bigrams.rows[np.argsort(all_bigrams.values)], sizes_to_offsets(counts)
        )

    def _candidates(self, bigrams: RaggedArray) -> Iterator[tuple[int, int]]:
        """Return (row, template ID) pairs where the full text meets the minimum bigram overlap."""
        known = bigrams.where(
            np.maximum(bigrams.values >> 32, bigrams.values % 2**32) < len(self._words)
        )
        known = known.where(np.isin(known.values, self._pairs))
        hits = np.unique(known.rows << 32 | np.searchsorted(self._pairs, known.values))
        sizes = np.bincount(hits >> 32, minlength=len(bigrams))
        postings = RaggedArray(hits % 2**32, sizes_to_offsets(sizes)).expand(
            self._holders
        )
        candidates, overlaps = np.unique(
            postings.rows << 32 | postings.values, return_counts=True
        )
        candidates = candidates[overlaps >= self._least_shared[candidates % 2**32]]
        return zip((candidates >> 32).tolist(), (candidates % 2**32).tolist())

    def _passages(
        self, bigrams: np.ndarray, template_id: int
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (Dice score, start, end) for the best span at each start, if it meets the threshold.

        Scans backwards with a bounded sliding window that tracks the next occurrence of each
        distinct bigram, so runtime is linear in text length even for highly repetitive input.
        """
        template_bigrams = self._sets[template_id]
        max_size = int(self._most_pairs[template_id])
        min_shared = int(self._least_shared[template_id])
        is_shared = np.isin(bigrams, template_bigrams).tolist()
        window: OrderedDict[int, int] = OrderedDict()
        num_shared = 0
        for start, bigram in zip(
            range(len(bigrams) - 1, -1, -1), bigrams[::-1].tolist()
        ):
            if window.pop(bigram, None) is None:
                num_shared += is_shared[start]
            window[bigram] = start
            if len(window) > max_size:
                num_shared -= is_shared[window.popitem(last=False)[1]]
            # Skip starts preceded by a shared bigram, since including it never lowers the score.
            if (
                num_shared >= min_shared
                and is_shared[start]
                and not (start and is_shared[start - 1])
            ):
                positions = list(reversed(window.values()))
                overlaps = accumulate(is_shared[position] for position in positions)
                scores = [
                    2 * overlap / (size + len(template_bigrams))
                    for size, overlap in enumerate(overlaps, 1)
                ]
                if (best_score := max(scores)) >= self._threshold:
                    yield best_score, start, positions[scores.index(best_score)] + 1

    def _names_rightly(
        self, bigrams: np.ndarray, start: int, end: int, template_id: int
    ) -> bool:
        """Return whether the template's required name and version appear in or near the span."""
        context = bigrams[max(start - _MARGIN, 0) : end + _MARGIN]
        words = [*(context >> 32).tolist(), int(context[-1]) % 2**32, None]

        def contains_phrase(phrase: str) -> bool:
            phrase_words = self._phrases[phrase]
            # "Version 2" must not match the start of "version 2.1".
            is_major = phrase_words[-1] in self._minor_versions and "." not in phrase
            return any(
                words[position - len(phrase_words) : position] == phrase_words
                and not (is_major and words[position] in self._minor_versions)
                for position in range(len(phrase_words), len(words))
            )

        return all(map(contains_phrase, self._templates[template_id].required))

    def _findings(
        self, bigrams: np.ndarray, template_ids: Sequence[int]
    ) -> list[tuple]:
        """Return the best match per license, keeping only the best of any overlapping spans.

        A prefix match is then extended to the full template if the following text also matches.
        """
        spans = sorted(
            (
                self._templates[template_id].rank,
                -dice,
                start - end,
                start,
                end,
                template_id,
            )
            for template_id in template_ids
            for dice, start, end in self._passages(bigrams, template_id)
            if self._names_rightly(bigrams, start, end, template_id)
        )
        covered = np.zeros(len(bigrams), bool)
        selected = []
        matches = {}
        for _, negative_dice, _, start, end, template_id in spans:
            if not covered[start:end].any():
                covered[start:end] = True
                selected.append((negative_dice, start, end, template_id))
        for negative_dice, start, end, template_id in selected:
            name, category, *_, rank = self._templates[template_id]
            if name in matches:
                continue
            covered[start:end] = False
            for _, full_negative_dice, _, full_start, full_end, full_id in spans:
                extends_match = (
                    full_id in self._wholes[template_id] and full_start < end < full_end
                )
                if extends_match and not covered[full_start:full_end].any():
                    negative_dice, start, end = full_negative_dice, full_start, full_end
                    break
            covered[start:end] = True
            sort_key = (rank, negative_dice, start - end, start)
            matches[name] = sort_key, (name, category, -negative_dice, start, end + 1)
        return [match for _, match in sorted(matches.values())]

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, vocabulary = split_normalized_words(texts)
        word_ids = pc.index_in(vocabulary, self._words).fill_null(-1).to_numpy()
        word_ids = np.where(
            word_ids >= 0, word_ids, len(self._words) + np.arange(len(vocabulary))
        )
        bigrams = _encode_bigrams(RaggedArray(word_ids[words.values], words.bounds))
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, candidates in groupby(self._candidates(bigrams), itemgetter(0)):
            matches[row] = self._findings(
                bigrams[row], [template_id for _, template_id in candidates]
            )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))


def scan_licenses(
    df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``licenses`` array column with the licenses matched anywhere in ``text``.

    Each match has a ``license``, ``category``, ``dice`` coefficient, and the offsets of its best
    span in the normalized words: ``first_word`` (zero-based) and ``end_word`` (exclusive). License
    texts sort before mentions, and "all rights reserved" sorts last. Within a rank, matches are
    ordered by descending score; ties go to the longer span, the earlier span, then the earlier
    template. A span with a different license name or version never matches, regardless of score.
    A span that matches both a full template and its prefix is scored against the full template.

    Null or empty text produces an empty array. Rows are scanned independently, regardless of ID,
    in a single pass without a shuffle. An existing ``licenses`` column is replaced and all other
    columns are preserved. Empty input returns an empty DataFrame.
    """
    matcher = TemplateMatcher(templates, threshold)
    scan_udf = make_text_udf(
        df.sparkSession, matcher, f"array<struct<{_MATCH_FIELDS}>>"
    )
    return with_struct_fields(
        df, struct(scan_udf(col("text").cast("string")).alias("licenses"))
    )
