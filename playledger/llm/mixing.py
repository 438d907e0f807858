"""Mix sources to target weights, where a document may belong to several sources at once."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from playledger.llm.columns import bind_once, quoted_col, unique_column_name, word_count
from playledger.llm.flow import Source, compute_capped_targets, solve_min_cost_flow
from playledger.operators.frames import collect_at_most
from playledger.operators.joins import broadcast_if_small
from playledger.operators.numbering import with_running_totals
from playledger.session import get_shuffle_partitions
from playledger.sources.scratch import ScratchSpace, materialize
from playledger.sources.tables import create_local_dataframe

MAX_EPOCHS = 3
MAX_PATTERNS = 1_000_000

# A document is long if it has more than 1/N of the words in its pattern (its set of sources), so
# every pattern has fewer than N long documents regardless of its size.
_LONG_DOCUMENT_DIVISOR = 512
_MAX_SORT_KEY = 2**63 - 1

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class Mixture:
    """A planned mixture. ``targets`` lists each ``source`` with its ``source_size`` and ``target``."""

    targets: DataFrame
    _documents: DataFrame
    _identity: Column
    _drawn: DataFrame

    @property
    def selection(self) -> DataFrame:
        """Return ``doc_id``, ``sources``, ``size``, ``copies``, ``taken`` and ``drawn_for`` per input row.

        ``taken`` is the word count across all copies, and ``drawn_for`` lists the source of each copy.
        """
        rows = self._drawn.selectExpr("*", "explode(sequence(1, repeats))")
        count_exprs = ("size(drawn_for) AS copies", "size * size(drawn_for) AS taken")
        return rows.selectExpr(
            "identity.doc_id", "sources", "size", *count_exprs, "drawn_for"
        )

    @property
    def corpus(self) -> DataFrame:
        """Return the mixed corpus: each input row, unchanged, once for every time it was sampled."""
        sample_col, copy_col = (
            unique_column_name(self._documents, name) for name in ("draw", "copy")
        )
        sampled = self._drawn.where("size(drawn_for) > 0").select(
            struct("identity", "drawn_for").alias(sample_col)
        )
        joined = self._documents.join(
            broadcast_if_small(sampled),
            self._identity == quoted_col(sample_col)["identity"],
        )
        return joined.withColumn(
            copy_col, explode(quoted_col(sample_col)["drawn_for"])
        ).drop(sample_col, copy_col)


def _get_document_sources(documents: DataFrame, source_column: str) -> Column:
    """Return each document's sorted, distinct sources, or ``[null]`` if it has none."""
    raw_sources = quoted_col(source_column)
    if not isinstance(documents.select(raw_sources).schema[0].dataType, ArrayType):
        return array(raw_sources.cast("string"))
    sources = array_sort(array_distinct(raw_sources.cast("array<string>")))
    return when(array_size(raw_sources) > 0, sources).otherwise(
        array(lit(None).cast("string"))
    )


def _sample_to_target(
    docs_by_size_desc: Column, target_words: Column, total_words: Column
) -> Column:
    """Return a selection mask for the given documents, aiming at ``target_words`` of ``total_words``.

    Each document is sampled with probability (words still needed / words remaining), unless
    selecting or skipping it lets the remaining documents get closer to the target.
    """

    def make_state(needed: Column, remaining: Column, mask: Column) -> Column:
        return struct(
            needed.alias("need"), remaining.alias("rest"), mask.alias("taken")
        )

    def update_state(acc: Column, document: Column) -> Column:
        needed = acc["need"]
        remaining = acc["rest"]
        words = document["words"]
        overshoot, shortfall = (
            greatest(error, lit(0))
            for error in (words - needed, needed - remaining + words)
        )
        is_sampled = (document["draw"] / 2.0**64 + 0.5) * remaining < needed
        return bind_once(
            when(overshoot == shortfall, is_sampled).otherwise(overshoot < shortfall),
            lambda is_selected: make_state(
                needed - words * is_selected.cast("int"),
                remaining - words,
                array_append(acc["taken"], is_selected),
            ),
        )

    empty_mask = array().cast("array<boolean>")
    return aggregate(
        docs_by_size_desc,
        make_state(target_words, total_words, empty_mask),
        update_state,
    )["taken"]


def _with_sampling_order(
    doc_sizes: DataFrame, allocations: DataFrame, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``draw``, the sort key for sampling documents within each pattern.

    A pattern's last epoch is partial, and a long document spanning the cutoff would put a source far
    off target. Long documents selected for that epoch therefore sort first, and unselected ones last.
    """
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "identity"))
    last_epoch = (
        "element_at(stretches, -1).end % greatest(pattern_size, 1) AS last_epoch"
    )
    pattern_totals = broadcast_if_small(
        allocations.selectExpr("pattern", "pattern_size", last_epoch)
    )
    document = expr("struct(size * repeats AS words, draw, identity)")
    sort_overrides = scratch.materialize(
        hashed.join(pattern_totals, "pattern")
        .where(f"size * repeats * {_LONG_DOCUMENT_DIVISOR} > pattern_size")
        .groupBy(pattern_totals.columns)
        .agg(sort_array(collect_list(document), asc=False).alias("long"))
        .withColumn(
            "taken",
            _sample_to_target(col("long"), col("last_epoch"), col("pattern_size")),
        )
        .selectExpr("posexplode(arrays_zip(long, taken)) AS (rank, own)")
        .selectExpr(
            "own.long.identity",
            f"IF(own.taken, -1, 1) * ({_MAX_SORT_KEY} - rank) AS moved",
        )
    )
    joined = hashed.join(broadcast_if_small(sort_overrides), "identity", "left")
    return joined.select(*doc_sizes.columns, coalesce("moved", "draw").alias("draw"))


def _assign_to_sources(
    ordered_docs: DataFrame, allocations: DataFrame, max_epochs: int
) -> DataFrame:
    """Add ``drawn_for``, the source assigned to each sampled copy of a document.

    A pattern's documents get cumulative word offsets in a seeded order, repeated once per epoch, and
    its sources get consecutive offset ranges. Each copy goes to the source whose range contains its
    midpoint. Running totals are range-partitioned on ``draw`` to spread a large source over all tasks.
    """
    num_ranges = 4 * get_shuffle_partitions(ordered_docs.sparkSession)
    boundaries = [2.0**64 * (i / num_ranges - 0.5) for i in range(1, num_ranges)]
    with_offsets = with_running_totals(
        ordered_docs,
        {"through": "size * repeats"},
        ["draw", "identity"],
        ["pattern"],
        boundaries,
    )
    doubled_midpoint = "2 * (epoch * pattern_size + through) - size * repeats"
    contains_midpoint = f"size > 0 AND 2 * s.start <= {doubled_midpoint} AND {doubled_midpoint} < 2 * s.end"
    matching_ranges = f"filter(stretches, s -> {contains_midpoint})"
    assigned_sources = f"flatten(transform(sequence(0, {max_epochs - 1}), epoch -> {matching_ranges})).source"
    return with_offsets.join(broadcast_if_small(allocations), "pattern").selectExpr(
        "identity",
        "size",
        "repeats",
        "stretches.source AS sources",
        f"{assigned_sources} AS drawn_for",
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    source_column: str = "source",
    max_patterns: int = MAX_PATTERNS,
) -> Mixture:
    """Sample ``share`` times the corpus word count, split across sources by weight.

    ``source_column`` holds a source or an array of sources. ``weights`` maps sources to weights, or
    is a callable that builds that mapping from the sources sorted by code point, null last. Word
    counts are aggregated by pattern (a document's set of sources), a minimum-cost flow allocates
    those totals to the source targets, and whole documents are sampled to match, to within half a
    document at each end of an allocation. No document is sampled more than ``max_epochs`` times.
    Where possible, each pattern's cutoff falls among its short documents. The result is
    deterministic for the same rows and ``seed``.

    The flow is solved outside Spark, using one total per pattern. Exceeding ``max_patterns``
    patterns raises an error rather than dropping data.

    A null source and a null or empty array map to the source ``None``. Null or blank texts have
    size 0 and are never sampled. IDs may be null or non-unique. Duplicate rows all count and are
    sampled together. Ties in document size are broken by seeded hash. Texts are counted in full
    regardless of length. Other columns are preserved, and empty input produces empty output.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share cannot be negative, and at least one epoch is needed"
        )
    spark = documents.sparkSession
    pattern = to_json(_get_document_sources(documents, source_column)).alias("pattern")
    doc_key = struct(col("doc_id"), xxhash64("text", pattern).alias("version"))
    with ScratchSpace(spark) as scratch:
        doc_sizes = scratch.materialize(
            documents.select(
                doc_key.alias("identity"), pattern, word_count("text").alias("size")
            )
            .groupBy("identity", "pattern", "size")
            .agg(expr("count(*) AS repeats"))
        )
        pattern_totals = doc_sizes.groupBy("pattern").agg(expr("sum(size * repeats)"))
        pattern_totals = sorted(
            collect_at_most(pattern_totals, max_patterns, "different sets of sources")
        )
        pattern_sizes = {
            tuple(json.loads(pattern_json)): size
            for pattern_json, size in pattern_totals
        }

        source_sizes: Counter[Source] = Counter()
        for sources, size in pattern_sizes.items():
            source_sizes.update(dict.fromkeys(sources, size))
        if callable(weights):
            weights = weights(
                sorted(source_sizes, key=lambda source: (source is None, source))
            )
        targets = compute_capped_targets(
            source_sizes, weights, share * sum(pattern_sizes.values()), max_epochs
        )
        flows = solve_min_cost_flow(
            pattern_sizes, {s: round(t) for s, t in targets.items()}, max_epochs
        )

        def build_source_ranges(flow: Mapping[Source, int]) -> list[dict]:
            end_offsets = zip(flow, accumulate(flow.values()))
            return [
                {"source": s, "start": end - flow[s], "end": end}
                for s, end in end_offsets
            ]

        allocations = create_local_dataframe(
            spark,
            [
                (*row, build_source_ranges(flow))
                for row, flow in zip(pattern_totals, flows.values())
            ],
            "pattern string, pattern_size long, "
            "stretches array<struct<source: string, start: long, end: long>>",
        )
        ordered_docs = _with_sampling_order(doc_sizes, allocations, seed, scratch)
        assignments = materialize(
            _assign_to_sources(ordered_docs, allocations, max_epochs)
        )
    target_rows = [
        (source, source_sizes[source], float(target))
        for source, target in targets.items()
    ]
    targets_df = create_local_dataframe(
        spark, target_rows, "source string, source_size long, target double"
    )
    return Mixture(targets_df, documents, doc_key, assignments)
