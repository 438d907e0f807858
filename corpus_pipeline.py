"""Five-stage pipeline that turns a table of raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but
the last return their input columns. Every stage processes texts of any length without truncation,
tolerates extra columns of any name (including null values), and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playledger.llm import fertility, jaccard, line_dedup, mixing, packing
from playledger.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_VOCABULARY,
    load_corpus_table,
    rotating_weights,
)
from playledger.llm.tasks import use_small_batches
from playledger.llm.vocabularies import vocabulary_path
from playledger.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Rows are evaluated independently of each other and of their id, so identical texts and duplicate
    rows get the same result.
    """
    use_small_batches(spark)
    return fertility.drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents with no remaining words.

    Null and empty texts are dropped. Among identical texts the lowest id is kept, with null ids
    ordered last. Duplicate rows are not deduplicated against each other.
    """
    use_small_batches(spark)
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Identical texts belong to the same cluster. Rows with a null id or no words are always kept, as
    are duplicates of a retained row.
    """
    use_small_batches(spark)
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per draw (up to three per document).

    A null source is treated as a separate source, and null or empty texts are never sampled. Ties
    are broken by a seeded hash, and duplicate rows are sampled together.
    """
    return mixing.mix_sources(docs, rotating_weights).corpus


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks with their ids and positions in packed sequences.

    A null or empty text yields a single end-of-document token, null ids stay null, and duplicate
    rows are each packed. Chunks of equal length are placed in id order.
    """
    use_small_batches(spark)
    chunks = packing.tokenize_and_split(
        docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return packing.pack_pieces(chunks, packing.compute_shard_count(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
