"""Built-in queries. Each takes a SparkSession and a folder of tables and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from playledger.llm import (
    extraction,
    fertility,
    jaccard,
    language,
    licenses,
    line_dedup,
    mixing,
    neighbors,
    packing,
    secret_scan,
    spelling,
    substring_dedup,
    whitening,
)
from playledger.llm.columns import WHITESPACE_PATTERN
from playledger.llm.flow import Source
from playledger.llm.tasks import use_small_batches
from playledger.llm.vocabularies import vocabulary_path
from playledger.operators.joins import broadcast_if_small
from playledger.sources.tables import get_table_location

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
NEIGHBORS = 20
QUERY_EVERY = 20


def load_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from ``folder`` and configure the session to send small batches to Python."""
    use_small_batches(spark)
    return spark.read.parquet(get_table_location(folder, table_name))


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    documents = load_corpus_table(spark, folder, "documents")
    pieces = packing.tokenize_and_split(
        documents, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, packing.compute_shard_count(documents))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and page, keyed by ``doc_id`` or ``page_id``.

    The text model is trained on the documents' labels, so those are not also used as a signal.
    A document's source is used as its host.
    """
    documents = load_corpus_table(spark, folder, "documents")
    pages = language.extract_language_signals(load_corpus_table(spark, folder, "pages"))
    records = documents.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages.select("page_id", "text", "host", "declared"), allowMissingColumns=True
    )
    predictions = language.identify_languages(
        records, language.train_text_model(documents)
    )
    signal_columns = ("text_language", "declared", "host", "prior_language")
    return predictions.select(
        "doc_id", "page_id", "language", "confidence", *signal_columns
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of every 20th embedding, excluding itself."""
    embeddings = load_corpus_table(spark, folder, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_EVERY == 0)
    return neighbors.nearest_neighbors(
        neighbors.build_index(embeddings), queries, NEIGHBORS
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of its pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.scan_secrets(
        load_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, tokeniser fertility and quality filter result."""
    return fertility.evaluate_quality(
        load_corpus_table(spark, folder, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "script"),
        *("chars_per_token", "fallback_share", "token_entropy", "relative_entropy"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mixture."""
    mixture = mixing.mix_sources(
        load_corpus_table(spark, folder, "documents"), rotating_weights
    )
    join_condition = col("sources")[0].eqNullSafe(col("source"))
    return mixture.selection.join(
        broadcast_if_small(mixture.targets), join_condition
    ).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best licence match (null if none) and all matched licence names."""
    best_match = get("licenses", 0)
    return licenses.scan_licenses(load_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            best_match[f].alias(f)
            for f in ("license", "category", "dice", "first_word", "end_word")
        ),
        array_join(sort_array("licenses.license"), ",").alias("all_licenses"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    documents = load_corpus_table(spark, folder, "documents")
    return jaccard.find_similar_components(documents, shingle_words=4, threshold=0.85)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = load_corpus_table(spark, folder, "pages")
    model = extraction.train_extractor(extraction.pseudo_label_pages(pages))
    return extraction.extract_main_text(pages, model).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduplicated = line_dedup.remove_repeated_lines(
        load_corpus_table(spark, folder, "documents")
    )
    return deduplicated.select("doc_id", "n_exact_removed", "n_near_removed", "text")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return counts and a digest of the rest."""
    documents = load_corpus_table(spark, folder, "documents")
    text = coalesce("text", lit(""))
    normalized_text = trim(
        regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    return substring_dedup.remove_repeated_passages(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word in the corpus to its more frequent spelling, if it has one."""
    return spelling.group_variants(
        spelling.extract_words(load_corpus_table(spark, folder, "documents"))
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project the embeddings onto their principal components and scale to unit variance."""
    embeddings = load_corpus_table(spark, folder, "embeddings")
    return whitening.whiten(embeddings, whitening.fit_whitening(embeddings)).drop(
        "embedding"
    )


BUILTIN_QUERIES = (
    main_texts,
    languages,
    quality_verdicts,
    secrets,
    license_findings,
    spelling_variants,
    deduplicated_lines,
    deduplicated_passages,
    similar_documents,
    whitened_embeddings,
    nearest_vectors,
    source_mixture,
    packed_pieces,
)
