"""Identify a document's language by combining signals from its text, HTML markup and URL.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

For long texts, the text likelihood dominates. Short or mixed-language texts depend more on the
declared language and the host's language distribution. Priors are smoothed hierarchically (host,
domain, suffix, corpus), so hosts with few documents back off to the broader levels.

An extra "other" class represents languages the text model was not trained on. It uses the mean
trigram distribution of the trained languages, and is a candidate only for rows whose markup or
suffix indicates such a language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_max,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    count,
    create_map,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    rtrim,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from playledger.llm.columns import bind_once, quoted_col, columns_except
from playledger.llm.dom import visible_texts
from playledger.llm.tasks import map_partitions, slice_batches, make_text_udf
from playledger.llm.words import (
    RaggedArray,
    sizes_to_offsets,
    code_points,
    mix64,
    split_words,
)
from playledger.operators.frames import collect_at_most
from playledger.operators.joins import lookup_join
from playledger.sources.scratch import materialize

UNDETERMINED = "und"
TRAINING_ROWS_PER_LANGUAGE = 20_000
# Each language adds 256 KiB to the broadcast model.
MAX_LANGUAGES = 500
# Weight of the parent prior, in documents, at each level from corpus to suffix, domain and host.
SMOOTHING = 10.0

# Primary language by country-code TLD.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}

_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
# A language's alphabet is the most frequent letters covering this fraction of its letter counts.
# Texts are weighted to roughly equal word counts so that long ones do not dominate the alphabet.
_ALPHABET_COVERAGE = 0.99
_MAX_WORDS_PER_TEXT = 2**20
_PSEUDO_COUNT = 0.5
# Each character appears in three trigrams, so scores are scaled to avoid triple counting.
_TRIGRAM_OVERLAP = 3
_HOST_LEVELS = ("suffix", "domain", "host")
_RESULT_COLUMNS = ("language", "confidence", "text_language", "prior_language")


def _extract_letters(vocabulary: pa.Array) -> RaggedArray:
    """Return the code points of each word's lowercased letters."""
    return code_points(
        pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", "")
    )


def _hash_trigrams(letters: RaggedArray) -> RaggedArray:
    """Return the hash bucket of the trigram centered on each letter of each word."""
    points = letters.values.astype(np.uint64)
    non_empty = letters.sizes > 0
    before = np.roll(points, 1)
    after = np.roll(points, -1)
    before[letters.bounds[:-1][non_empty]] = after[
        letters.bounds[1:][non_empty] - 1
    ] = 0
    hashes = mix64(before << np.uint64(42) | points << np.uint64(21) | after)
    return RaggedArray(
        (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32), letters.bounds
    )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-language counts for the trigram buckets and an equal number of letter buckets."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(2 * _NUM_BUCKETS))
    for batch in slice_batches(batches):
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            words, vocabulary = split_words(texts)
            letters = _extract_letters(vocabulary)
            word_weights = _MAX_WORDS_PER_TEXT // words.sizes[words.rows] + 1
            unigrams = _NUM_BUCKETS + letters.values % _NUM_BUCKETS
            for buckets, weights in (
                (_hash_trigrams(letters).values, None),
                (unigrams, word_weights),
            ):
                frequencies = np.bincount(words.values, weights, len(vocabulary))[
                    letters.rows
                ]
                counts[language.as_py()] += np.bincount(
                    buckets, frequencies, 2 * _NUM_BUCKETS
                )
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals)
        columns = [
            pa.repeat(language, len(nonzero)),
            nonzero,
            totals[nonzero].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["language", "bucket", "uses"])


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes over hashed character trigrams: one row of log probabilities per language.

    The last row is the "other" class. ``alphabet`` is a mask of the trained languages' letters.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    alphabet: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return the log-likelihood of each full text under each class.

        The result is null for a text with no letters, and empty if at least half of its letters
        are outside the model's alphabet.
        """
        words, vocabulary = split_words(texts)
        letters = _extract_letters(vocabulary)
        trigrams = _hash_trigrams(letters)
        num_known = letters.sums(self.alphabet[letters.values % _NUM_BUCKETS])
        word_scores = (
            trigrams.sums(row[trigrams.values]) for row in self.log_probabilities
        )
        scores = [words.sums(row[words.values]) for row in word_scores]
        is_known_script = words.sums((2 * num_known - letters.sizes)[words.values]) > 0
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_known_script * len(scores)).astype(np.int32),
            np.stack(scores, axis=1)[is_known_script].ravel() / _TRIGRAM_OVERLAP,
            mask=pa.array(words.sums(letters.sizes[words.values]) == 0),
        )


def _parse_language_code(tag: Column) -> Column:
    """Extract the lowercased primary subtag from a tag such as ``en-GB``, or null if absent."""
    return nullif(
        lower(regexp_extract(tag.cast("string"), r"^\s*([A-Za-z]+)", 1)), lit("")
    )


def _build_alphabet(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the letters common in any language (one row of ``counts`` each).

    Rare letters, such as those from foreign-language quotations, are excluded.
    """
    sorted_counts = np.sort(counts, axis=1)
    is_rare = sorted_counts.cumsum(axis=1) < (1 - _ALPHABET_COVERAGE) * counts.sum(
        axis=1, keepdims=True
    )
    min_counts = np.take_along_axis(
        sorted_counts, is_rare.sum(axis=1, keepdims=True), axis=1
    )
    return (counts >= np.maximum(min_counts, 1)).any(axis=0)


def train_text_model(
    labeled_df: DataFrame,
    label_column: str = "lang",
    rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> TextModel:
    """Train a trigram model on up to roughly ``rows_per_language`` full texts per language.

    Texts are sampled by hash. Rows missing a label or text are skipped; if none remain, the model
    contains only ``UNDETERMINED``. ``max_languages`` guards against passing a non-label column:
    exceeding it raises an error instead of dropping languages.
    """
    language = _parse_language_code(col(label_column)).alias("language")
    training_df = labeled_df.select(language, col("text").cast("string"))
    class_sizes = training_df.dropna(subset="language").groupBy("language").count()
    class_sizes = dict(collect_at_most(class_sizes, max_languages, "languages"))
    size_map = create_map(*(lit(part) for item in class_sizes.items() for part in item))
    sample_bucket = pmod(
        xxhash64("text"), size_map.cast("map<string, long>")[col("language")]
    )
    counts_df = map_partitions(
        training_df.where(sample_bucket < rows_per_language),
        _count_trigrams,
        "language string, bucket long, uses long",
    )
    table = (
        counts_df.groupBy("language", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = sorted(table["language"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((len(languages), 2 * _NUM_BUCKETS))
    language_indices = pc.index_in(table["language"], pa.array(languages)).to_numpy()
    counts[language_indices, table["bucket"].to_numpy()] = table["uses"].to_numpy()
    counts, letter_counts = np.hsplit(counts, 2)
    smoothed = counts + _PSEUDO_COUNT
    probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    # Zero out trigrams unseen in every language, or they would favor the one with the least data.
    log_probs = np.log(np.vstack([probs, probs.mean(axis=0)])) * counts.any(axis=0)
    return TextModel(
        tuple(languages), log_probs.astype(np.float32), _build_alphabet(letter_counts)
    )


def extract_language_signals(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with its visible ``text`` and ``declared`` language, and add ``host``."""
    patterns = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
    )
    declared = coalesce(
        *(nullif(regexp_extract("html", p, 1), lit("")) for p in patterns)
    )
    host = regexp_extract(
        "url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    text = make_text_udf(pages_df.sparkSession, visible_texts, "string")(
        col("html").cast("string")
    )
    signals = {"text": text, "declared": declared, "host": nullif(host, lit(""))}
    return pages_df.withColumns(signals).drop("html")


def _host_level_columns(host: Column) -> list[Column]:
    host = nullif(lower(rtrim(host.cast("string"), lit("."))), lit(""))
    suffix = nullif(regexp_extract(host, r"\.([a-z][^.]*)$", 1), lit(""))
    # Many country-code TLDs register domains under a second-level suffix, such as co.uk.
    has_two_part_suffix = host.rlike(r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    domain = when(has_two_part_suffix, substring_index(host, ".", -3))
    domain = domain.when(suffix.isNotNull(), substring_index(host, ".", -2))
    return [
        column.alias(level)
        for column, level in zip((suffix, domain, host), _HOST_LEVELS)
    ]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_array(values: Column) -> Column:
    return bind_once(
        values,
        lambda v: bind_once(
            _array_sum(v), lambda total: transform(v, lambda x: x / total)
        ),
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(v: Column) -> Column:
        return bind_once(
            array_max(v), lambda max_logit: transform(v, lambda x: exp(x - max_logit))
        )

    return _normalize_array(bind_once(logits, shifted_exp))


def _sum_votes(num_classes: int) -> Column:
    # Sum as decimals so the result does not depend on aggregation order.
    sums = (
        F.sum(col("votes")[i].cast("decimal(24,6)")).cast("double")
        for i in range(num_classes)
    )
    return array(*(coalesce(total, lit(0.0)) for total in sums))


def _with_language_hints(df: DataFrame, model_languages: Column) -> DataFrame:
    """Encode the markup and suffix languages as class indices ``declared`` and ``expected``.

    ``other`` is the first of the two hints that is a valid code not in ``model_languages``.
    """
    iso_codes = " ".join(df.sparkSession._jvm.java.util.Locale.getISOLanguages())
    suffix_map = create_map(
        *(lit(part) for item in SUFFIX_LANGUAGES.items() for part in item)
    )
    hints = {
        "declared": col("declared"),
        "expected": try_element_at(suffix_map, col("suffix")),
    }
    other_codes = array_except(split(lit(iso_codes), " "), model_languages)
    other = coalesce(
        *(when(array_contains(other_codes, code), code) for code in hints.values())
    )
    classes = array_append(model_languages, col("other"))
    class_indices = {
        name: array_position(classes, code) - 1 for name, code in hints.items()
    }
    return df.withColumn("other", other).withColumns(class_indices)


def _with_host_prior(
    scored_df: DataFrame, corpus_prior: np.ndarray, smoothing: float
) -> DataFrame:
    """Add a smoothed leave-one-out ``prior`` that excludes the row's own votes at each level."""
    num_classes = len(corpus_prior)
    host_votes_df = materialize(
        scored_df.groupBy(*_HOST_LEVELS).agg(_sum_votes(num_classes).alias("votes"))
    )
    prior = transform(
        lit(corpus_prior), lambda p, i: p + i.eqNullSafe(col("expected")).cast("double")
    )
    df = scored_df
    zeros = lit(np.zeros(num_classes))
    for level in _HOST_LEVELS:
        level_votes_df = host_votes_df.groupBy(level).agg(
            _sum_votes(num_classes).alias(f"{level}_votes")
        )
        df = lookup_join(
            df, level_votes_df, level, "left", "place", keys_like=scored_df
        )
        peer_votes = zip_with(
            f"{level}_votes",
            coalesce("votes", zeros),
            lambda a, b: greatest(a - b, lit(0)),
        )
        prior = zip_with(
            coalesce(peer_votes, zeros),
            _normalize_array(prior),
            lambda n, p: n + smoothing * p,
        )
    return df.withColumn("prior", _normalize_array(prior))


def identify_languages(
    df: DataFrame, model: TextModel, smoothing: float = SMOOTHING
) -> DataFrame:
    """Identify each row's language from ``text`` and the optional ``declared`` and ``host`` columns.

    Returns all columns except ``text``, plus ``language``, its posterior probability as
    ``confidence``, and the text-only and prior-only predictions ``text_language`` and
    ``prior_language``. Existing columns with these names are replaced. Priors and the accuracy of
    declared languages are estimated from the entire input.

    A language missing from the model is a candidate if a declared ISO 639-1 code or a country-code
    TLD indicates it. Null signals and texts without letters are ignored. A text mostly in an
    unknown script supports only such a candidate. Rows with no usable text or declared language
    are ``UNDETERMINED``, with confidence 0. Ties go to the alphabetically first trained language.
    Duplicate rows all contribute to the priors. Empty input returns an empty DataFrame.
    """
    spark = df.sparkSession
    num_languages = len(model.languages)
    model_languages = array(*map(lit, model.languages))
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.log_likelihoods(texts),
        "array<double>",
    )

    def col_or_null(name: str) -> Column:
        return col(name) if name in df.columns else lit(None)

    # Alias passthrough columns by position to avoid name collisions with intermediate columns.
    passthrough_columns = df.select(
        columns_except(df, ("text", *_RESULT_COLUMNS))
    ).columns
    scored_df = df.select(
        *(
            quoted_col(name).alias(f"carried_{i}")
            for i, name in enumerate(passthrough_columns)
        ),
        score_udf(col("text").cast("string")).alias("logs"),
        _parse_language_code(col_or_null("declared")).alias("declared"),
        *_host_level_columns(col_or_null("host")),
    )
    neg_inf = lit(-np.inf)
    other_is_null = col("other").isNull()
    other_only_scores = when(
        ~other_is_null, array_append(array_repeat(neg_inf, num_languages), 0.0)
    )
    log_likelihoods = (
        when(array_size("logs") == 0, other_only_scores)
        .when(other_is_null, array_append(F.slice("logs", 1, num_languages), neg_inf))
        .otherwise(col("logs"))
    )
    new_columns = {
        "votes": _softmax(col("logs")),
        "place": monotonically_increasing_id(),
    }
    scored_df = materialize(
        _with_language_hints(scored_df, model_languages)
        .withColumn("logs", log_likelihoods)
        .withColumns(new_columns)
    )

    agreement = get("votes", col("declared").cast("int")).cast("decimal(24,6)")
    votes, total_agreement, num_declarations = scored_df.agg(
        _sum_votes(num_languages + 1), F.sum(agreement), count(agreement)
    ).first()
    # Smooth the estimate with a prior of nine correct declarations out of ten.
    declared_accuracy = min(
        (float(total_agreement or 0) + 9) / (num_declarations + 10), 0.99
    )
    declared_bonus = max(
        np.log(declared_accuracy / (1 - declared_accuracy) * num_languages), 0.0
    )

    with_prior_df = _with_host_prior(
        scored_df, (np.array(votes) + 1) / (sum(votes) + len(votes)), smoothing
    )
    posterior = _softmax(
        transform(
            "prior",
            lambda prior, i: log(prior)
            + coalesce(
                get("logs", i),
                when(other_is_null & (i == num_languages), neg_inf),
                lit(0.0),
            )
            + when(col("declared") == i, float(declared_bonus)).otherwise(0.0),
        )
    )

    def argmax_language(column: str) -> Column:
        index = (array_position(column, array_max(column)) - 1).cast("int")
        return get(
            array_append(model_languages, coalesce("other", lit(UNDETERMINED))), index
        )

    has_evidence = col("logs").isNotNull() | (col("declared") >= 0)
    return with_prior_df.withColumn("posterior", when(has_evidence, posterior)).select(
        *(
            col(f"carried_{i}").alias(name)
            for i, name in enumerate(passthrough_columns)
        ),
        coalesce(argmax_language("posterior"), lit(UNDETERMINED)).alias("language"),
        coalesce(array_max("posterior"), lit(0.0)).alias("confidence"),
        argmax_language("logs").alias("text_language"),
        argmax_language("prior").alias("prior_language"),
    )
