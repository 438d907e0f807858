"""Detect credentials in text by regex and entropy, using only built-in Spark functions.

Each row is processed independently, so a scan is a single pass with no shuffle or Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    floor,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from playledger.llm.columns import bind_once, with_struct_fields

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for strings over one alphabet.

    A string is flagged if any ``window`` consecutive characters have entropy >= ``min_bits``.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def any_character(self) -> str:
        return f"[{''.join(c if c.isalnum() else '\\' + c for c in self.alphabet)}]"


# Ordered by increasing alphabet size. About 90% of random windows reach the entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", f"{digits}abcdefABCDEF", 20, 3.0),
    CharacterClass("entropy_base32", f"{ascii_uppercase}234567", 20, 3.5),
    CharacterClass("entropy_base64", f"{ascii_letters}{digits}+/_-", 20, 3.8),
)

# High-entropy false positives: words, numbers, UUIDs, paths and slugs, and placeholders.
ALLOW_LIST = (
    "^(?:[A-Z]?[a-z]{2,19}+(?![a-z])|[A-Z]{1,19}+(?![A-Za-z])|[-_/+])++$",
    # A single long word. Unlike random letters, real words rarely have more than one j, q or x.
    "^(?![^jqxJQX]*+.[^jqxJQX]*+.)(?:[A-Z]?[a-z]++|[A-Z]++)$",
    "^[0-9]*+$",
    "^(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^(?:[A-Z]?[a-z]*+[0-9]*+[-_/])++[A-Z]?[a-z]*+[0-9]*+$",
    "(?i)example|sample|dummy|placeholder|changeme|abcdefgh|12345678|qwertyui",
)

# Sums of count * log2(count) use fixed-point integers so that rounding error does not accumulate.
_UNITS_PER_BIT = 10**9


def _prefix_sums(increments: Column) -> Column:
    """Compute prefix sums of a non-empty array, doubling the stride to avoid quadratic cost."""

    def add_stride(sums: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def compute_sums(values: Column) -> Column:
        powers = sequence(lit(0), floor(F.log2(size(values))))
        return aggregate(powers, values, add_stride)

    return bind_once(increments, compute_sums)


def _matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``end`` offset of each non-overlapping match, left to right."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        increments = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        matches = arrays_zip(
            values.alias("value"), _prefix_sums(increments).alias("end")
        )
        matches = matches.cast("array<struct<value: string, end: int>>")
        return when(size(values) > 0, matches).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def max_window_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over all sliding windows, in bits per character.

    The string must be at least one window long. A window's entropy is
    ``log2(w) - sum(c * log2(c)) / w`` over its character counts. Each step changes two counts, so
    only two terms of the sum need updating.
    """
    window = char_class.window
    terms = [
        round(count * log2(count or 1) * _UNITS_PER_BIT) for count in range(window + 1)
    ]
    deltas = array(*(lit(b - a).cast("long") for a, b in zip(terms, terms[1:])))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_min_total(codes: Column) -> Column:
        def slide_window(acc: Column, position: Column) -> Column:
            entering = codes[position]
            leaving = get(codes, position - window)
            counts = transform(
                acc["counts"],
                lambda count, code: count
                + (code == entering).cast("int")
                - code.eqNullSafe(leaving).cast("int"),
            )
            added = deltas[acc["counts"][entering]]
            removed = when(
                position >= window, deltas[acc["counts"][leaving] - 1]
            ).otherwise(0)
            total = acc["total"] + when(entering == leaving, 0).otherwise(
                added - removed
            )
            min_total = when(position >= window - 1, least(acc["least"], total))
            return make_state(counts, total, min_total)

        zero_counts = array_repeat(lit(0), len(char_class.alphabet))
        initial = make_state(zero_counts, lit(0).cast("long"), lit(None).cast("long"))
        return aggregate(sequence(lit(0), size(codes) - 1), initial, slide_window)[
            "least"
        ]

    codes = transform(
        split(value, ""), lambda c: F.position(c, lit(char_class.alphabet)) - 1
    )
    return log2(window) - bind_once(codes, compute_min_total) / (
        window * _UNITS_PER_BIT
    )


def _span_struct(match: Column, order: int, kind: str, entropy: Column) -> Column:
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        lit(order).alias("order"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )


def _pattern_spans(text: Column, order: int, kind: str) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    matches = _matches(text, PATTERNS[kind])
    matches = F.filter(matches, meets_min_length) if kind == "assign" else matches
    return transform(matches, lambda match: _span_struct(match, order, kind, lit(None)))


def _entropy_spans(
    text: Column,
    order: int,
    char_class: CharacterClass,
    exclude_patterns: Sequence[str],
) -> Column:
    def score_match(match: Column) -> Column:
        return _span_struct(
            match,
            order,
            char_class.kind,
            max_window_entropy(match["value"], char_class),
        )

    candidates = _matches(text, f"{char_class.any_character}{{{char_class.window},}}")
    if exclude_patterns:
        exclude_regex = "|".join(f"(?:{pattern})" for pattern in exclude_patterns)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(exclude_regex)
        )
    spans = transform(candidates, score_match)
    return F.filter(spans, lambda span: span["entropy"] >= char_class.min_bits)


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of ``(kind, start, end, entropy)`` structs; see ``scan_secrets``."""
    text = coalesce(text.cast("string"), lit(""))
    span_arrays = [
        _pattern_spans(text, order, kind) for order, kind in enumerate(PATTERNS)
    ]
    exclude_patterns = list(allow_list)
    for char_class in classes:
        span_arrays.append(
            _entropy_spans(text, len(span_arrays), char_class, exclude_patterns)
        )
        exclude_patterns = [*exclude_patterns, f"^{char_class.any_character}*+$"]
    fields = ("kind", "start", "end", "entropy")
    return transform(
        sort_array(concat(*span_arrays)),
        lambda span: struct(*(span[f].alias(f) for f in fields)),
    )


def scan_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the spans of likely credentials anywhere in ``text``.

    Matches of ``PATTERNS`` are always reported. A run of characters from one of ``classes`` is
    reported if it has a high-entropy window and contains no match of a Java regex in
    ``allow_list``. If a run fits several classes, only the first applies. Offsets are zero-based
    code points with an exclusive end. Spans are sorted by start, then by kind in declaration order.

    Null or empty text yields an empty array. Rows are scanned independently, regardless of id.
    An existing ``secrets`` column is replaced and all other columns are preserved. Empty input
    yields an empty DataFrame.
    """
    spans = secret_spans(col("text"), classes, allow_list)
    return with_struct_fields(documents, struct(spans.alias("secrets")))
