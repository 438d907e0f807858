"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node has one of three states: boilerplate (``_FURNITURE``), an ancestor of the article
(``_FRAME``) or article content (``_CONTENT``). Markup and text features score each state, and
parent-child potentials couple neighboring nodes. Context can therefore keep a one-word paragraph
or drop a long comment. A text block is kept if its marginal probability of being content meets
the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_count, regexp_extract, xxhash64

from playledger.llm.columns import with_struct_fields
from playledger.llm.dom import Page, visible_texts
from playledger.llm.page_features import (
    NUM_EDGE_TYPES,
    NUM_FEATURES,
    extract_node_features,
)
from playledger.llm.page_layouts import generate_labelled_pages
from playledger.llm.tasks import make_text_udf
from playledger.llm.tree_model import Forest, TreeModel, fit_tree_model
from playledger.llm.words import as_list

TRAINING_PAGES = 100
SYNTHETIC_PAGES = 800
THRESHOLD = 0.5

_NODE_STATES = _FURNITURE, _FRAME, _CONTENT = range(3)


def _sample_pages(pages_df: DataFrame, max_pages: int) -> DataFrame:
    return pages_df.dropna().orderBy(xxhash64("html")).limit(max_pages)


def pseudo_label_pages(
    pages_df: DataFrame, max_pages: int = TRAINING_PAGES
) -> DataFrame:
    """Return the ``html`` and main ``text`` of up to ``max_pages`` pages with unambiguous markup.

    A page is eligible if it has a single article that starts with the headline and contains only
    plain paragraphs. All pages are scanned, and the eligible ones are sampled by hash.
    """
    article_pattern = r"(?i)<article>\s*(<h1>(?:[^<]++|</?(?:h[1-6]|p|b|i|em|strong|br)>)*+)</article>"
    article = regexp_extract("html", article_pattern, 1)
    text = make_text_udf(pages_df.sparkSession, visible_texts, "string")(article)
    is_eligible = (article != "") & (regexp_count("html", lit("(?i)<article")) == 1)
    eligible_df = pages_df.select(col("html").cast("string")).where(is_eligible)
    # Without the coalesce, Spark pushes the text UDF below the limit and sorts all pages.
    return _sample_pages(eligible_df, max_pages).coalesce(1).withColumn("text", text)


def _label_nodes(
    forest: Forest, pages: Sequence[Page], texts: Sequence[str]
) -> np.ndarray:
    """Return the state label of each node.

    The article is the smallest subtree containing every block that matches a line of the main text.
    """
    lines_by_page = [set(text.split("\n")) - {""} for text in texts]
    is_main_text = np.array(
        [
            node.text in lines
            for page, lines in zip(pages, lines_by_page)
            for node in page.nodes
        ]
    )
    block_counts = forest.sum_below(is_main_text)
    is_common_ancestor = (
        (block_counts > 0)
        & (block_counts == block_counts[forest.roots][forest.trees])
        & ~is_main_text
    )
    is_article_root = forest.best_of_tree(
        (np.arange(len(block_counts)) + 1) * is_common_ancestor
    )
    return np.select(
        [is_common_ancestor & ~is_article_root, block_counts > 0],
        [_FRAME, _CONTENT],
        _FURNITURE,
    )


def train_extractor(
    labelled_df: DataFrame | None = None,
    max_pages: int = TRAINING_PAGES,
    starter_pages: int = SYNTHETIC_PAGES,
) -> TreeModel:
    """Fit the model on at most ``max_pages`` rows of ``html`` and main ``text``, sampled by hash.

    Adds ``starter_pages`` synthetic pages so that the model learns common layouts even if the
    labelled data is small or homogeneous. Rows containing nulls are skipped.
    """
    examples = generate_labelled_pages(starter_pages)
    if labelled_df is not None:
        examples += sorted(
            _sample_pages(labelled_df.select("html", "text"), max_pages).collect()
        )
    if not examples:
        raise ValueError("there are no labelled pages to learn from")
    pages = [Page(html) for html, _ in examples]
    features = extract_node_features(pages)
    labels = _label_nodes(features.forest, pages, [text for _, text in examples])
    return fit_tree_model(
        features, labels, (NUM_FEATURES, NUM_EDGE_TYPES, len(_NODE_STATES))
    )


def _extract_batch(htmls: pa.Array, model: TreeModel, threshold: float) -> pa.Array:
    pages = [Page(html) for html in as_list(htmls)]
    marginals = iter(
        model.marginals(extract_node_features(pages))[0][:, _CONTENT].tolist()
    )
    texts, confidences = [], []
    for page in pages:
        blocks = [(node.text, p) for node, p in zip(page.nodes, marginals) if node.text]
        texts.append("\n".join(text for text, p in blocks if p >= threshold))
        confidences.append(min((max(p, 1 - p) for _, p in blocks), default=1.0))
    columns = [pa.array(texts, pa.string()), pa.array(confidences, pa.float64())]
    return pa.StructArray.from_arrays(columns, ["text", "confidence"])


def extract_main_text(
    pages_df: DataFrame, model: TreeModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its lowest per-block ``confidence``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A line break tag ends a block, and ``threshold`` is inclusive.
    Null or empty HTML and pages without content produce an empty string. Malformed markup is parsed
    on a best-effort basis.

    Rows are processed independently, regardless of id, in one pass without a shuffle. The two new
    columns replace any with the same names, and all others are preserved. Empty input produces
    empty output.
    """
    extract_udf = make_text_udf(
        pages_df.sparkSession,
        partial(_extract_batch, model=model, threshold=threshold),
        "struct<text: string, confidence: double>",
    )
    return with_struct_fields(pages_df, extract_udf(col("html").cast("string")))
