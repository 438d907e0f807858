import random
from collections import Counter, defaultdict
from itertools import product
from math import ceil

import pytest

from playledger.llm import flow, mixing, queries
from playledger.sources.tables import create_local_dataframe
from tests.llm import corpus


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"tiny": 1, "small": 10, "large": 89, None: 0, "unwanted": 50}
    targets = flow.compute_capped_targets(
        sizes, {"tiny": 3, "small": 2, "large": 1, None: 1}, 100, 3
    )
    assert targets == {"tiny": 3, "small": 30, "large": 67, None: 0, "unwanted": 0}


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    sizes = {pattern: rng.randint(1, 4) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        epochs = (word / sizes[p] for p in sizes for word in range(outflow[p] + 1))
        return sum(amounts), -sum(
            ceil(epoch * flow.STEPS_PER_EPOCH) for epoch in epochs
        )

    solution = flow.solve_min_cost_flow(sizes, quotas, max_epochs=2)
    all_flows = product(*(range(quotas[source] + 1) for _, source in arcs))
    assert score_flow([solution[pattern][source] for pattern, source in arcs]) == max(
        map(score_flow, all_flows)
    )


def test_assigns_shared_documents_to_source_with_unmet_quota(shuffling):
    shared = [["web", "code"], ["code", "web", "web"]]
    memberships = [["web"]] * 300 + shared * 100 + [["code"]] * 100
    rows = [
        (doc_id, "five words in this text", sources)
        for doc_id, sources in enumerate(memberships)
    ]
    documents = create_local_dataframe(
        shuffling, rows, "doc_id long, text string, source array<string>"
    )
    selection = mixing.mix_sources(documents, {"web": 1, "code": 1}).selection.collect()
    assert {row.doc_id: row.drawn_for for row in selection} == {
        doc_id: ["web" if doc_id < 300 else "code"] for doc_id in range(600)
    }


def test_query_meets_source_targets(spark, generated):
    rows_by_id = corpus.collect_by_id(queries.source_mixture(spark, str(generated)))
    rows_by_source = defaultdict(list)
    for document in corpus.stored(generated, "documents"):
        row = rows_by_id[document["doc_id"]]
        assert row["size"] == len(document["text"].encode().split())
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
        rows_by_source[document["source"]].append(row)
    targets = {source: rows[0]["target"] for source, rows in rows_by_source.items()}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in rows_by_id.values())
    )
    targets_per_weight = set()
    for i, (source, rows) in enumerate(sorted(rows_by_source.items())):
        sizes, copies = [row["size"] for row in rows], [row["copies"] for row in rows]
        assert rows[0]["source_size"] == sum(sizes) and max(copies) - min(copies) <= 1
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(sizes) / 2 + 1
        )
        if targets[source] < 3 * sum(sizes):
            targets_per_weight.add(round(targets[source] / (i % 3 + 1), 6))
    assert len(targets_per_weight) == 1


@pytest.mark.parametrize("share, long_copies", [(0.3, {0}), (0.5, {0, 1}), (2.75, {3})])
def test_meets_target_despite_long_document(shuffling, share, long_copies):
    sources = [f"source {i}" for i in range(30)]
    source_texts = product(sources, ["word " * 800] + ["two words"] * 600)
    rows = [(doc_id, *row) for doc_id, row in enumerate(source_texts)]
    documents = create_local_dataframe(
        shuffling, rows, "doc_id long, source string, text string"
    )
    selection = mixing.mix_sources(
        documents, dict.fromkeys(sources, 1), share
    ).selection
    source_totals = selection.groupBy("sources").sum("taken").collect()
    assert [num_words for _, num_words in source_totals] == [round(2000 * share)] * len(
        sources
    )
    assert {
        row.copies for row in selection.where("size = 800").collect()
    } == long_copies


def test_sample_depends_on_seed_but_not_partitioning(spark):
    documents = corpus.make_documents(
        spark, [" ".join(corpus.generate_words(n % 7 + 1, n)) for n in range(300)]
    )

    def collect_sample(df, seed):
        return sorted(
            mixing.mix_sources(df, {"web": 1}, share=0.5, seed=seed).corpus.collect()
        )

    assert (
        collect_sample(documents, 1)
        == collect_sample(documents.repartition(7), 1)
        != collect_sample(documents, 2)
    )


def test_counts_and_samples_edge_case_rows(spark):
    documents = corpus.make_edge_case_documents(spark)
    mixture = mixing.mix_sources(documents, queries.rotating_weights, share=3)
    non_blank_counts = Counter(
        row for row in documents.collect() if (row.text or "").strip()
    )
    assert Counter(mixture.corpus.collect()) == {
        row: 3 * count for row, count in non_blank_counts.items()
    }
    assert mixture.selection.count() == len(corpus.EDGE_CASE_ROWS)
    assert {row.source for row in mixture.targets.collect()} == {
        None,
        "",
        "books",
        "web",
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_blank_input_returns_empty_sample(spark, texts):
    mixture = mixing.mix_sources(
        corpus.make_documents(spark, texts), queries.rotating_weights
    )
    assert [row.taken for row in mixture.selection.collect()] == [0] * len(texts)
    assert mixture.corpus.collect() == []
