from collections import Counter

import pytest

import corpus_pipeline
from playledger.sources.scratch import materialize
from playledger.sources.tables import create_local_dataframe
from tests.llm import corpus


def collect_stage_results(spark, documents):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = documents.dtypes
        documents = materialize(stage(spark, documents, ""))
        assert name == "packing" or documents.dtypes == input_dtypes
        results[name] = corpus.collect_records(documents)
    return results


def test_each_stage_transforms_previous_stage_output(spark, generated):
    # These single-line documents are near duplicates but differ too much for line dedup to match.
    extended_text = f"{corpus.PROSE} Indeed, they mentioned it repeatedly."
    near_duplicates = corpus.make_documents(spark, [corpus.PROSE, extended_text])
    documents = spark.read.parquet(f"{generated}/documents.parquet").union(
        near_duplicates.withColumn("doc_id", near_duplicates.doc_id + 10**6)
    )
    filtered, line_deduped, doc_deduped, mixed, packed = collect_stage_results(
        spark, documents
    ).values()
    ids = [
        {row["doc_id"] for row in rows}
        for rows in (filtered, line_deduped, doc_deduped, mixed)
    ]
    assert ids[0] > ids[1] > ids[2] > ids[3] and len(ids[2]) > 0.6 * documents.count()

    lines = [line for row in line_deduped for line in row["text"].split("\n")]
    assert len(lines) == len(set(lines))
    assert all(row["n_chars"] == len(row["text"]) for row in line_deduped)
    copies = Counter(row["doc_id"] for row in mixed)
    assert 1 < max(copies.values()) <= 3
    assert Counter(row["doc_id"] for row in packed if row["piece"] == 0) == copies
    assert all(len(row["ids"]) == 4 * row["length"] for row in packed)


def test_pipeline_is_deterministic(spark, data_dir):
    first, second = (
        corpus_pipeline.run(spark, str(data_dir / "sf0.001")) for _ in range(2)
    )
    assert sorted(first.collect()) == sorted(second.collect()) != []


@pytest.mark.parametrize(
    "rows, packed_ids", [(corpus.EDGE_CASE_ROWS, [1, 1]), ([], [])], ids=["odd", "none"]
)
def test_handles_edge_case_rows_and_empty_input(spark, rows, packed_ids):
    documents = corpus.with_conflicting_columns(
        create_local_dataframe(spark, rows, corpus.DOCUMENTS_DDL)
    )
    assert [
        row["doc_id"] for row in collect_stage_results(spark, documents)["packing"]
    ] == packed_ids


def run_stage_on_edge_cases(spark, stage):
    documents = corpus.make_edge_case_documents(spark)
    result = dict(corpus_pipeline.STAGES)[stage](spark, documents, "")
    assert stage == "packing" or result.dtypes == documents.dtypes
    return corpus.collect_records(result)


@pytest.mark.parametrize(
    "stage, ids",
    [
        ("line_dedup", [0, 1, 1, 6, 7, 7]),
        ("jaccard_join", [0, 0, 1, 1, 3, 4, 5, 6, 7, 7]),
    ],
)
def test_dedup_stages_handle_unfiltered_edge_case_rows(spark, stage, ids):
    rows = run_stage_on_edge_cases(spark, stage)
    assert sorted(row["doc_id"] or 0 for row in rows) == ids
    assert corpus.LONG_TEXT in [row["text"] for row in rows]
    assert {row[name] for row in rows for name in corpus.CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_mixing_and_packing_handle_unfiltered_edge_case_rows(spark):
    sample_counts = Counter(
        row["doc_id"] for row in run_stage_on_edge_cases(spark, "source_mixing")
    )
    assert sample_counts == {None: 3, 1: 6, 2: 3, 6: 1, 7: 6}
    pieces = run_stage_on_edge_cases(spark, "packing")
    first_piece_doc_ids = [row["doc_id"] for row in pieces if row["piece"] == 0]
    assert Counter(first_piece_doc_ids) == Counter(
        row[0] for row in corpus.EDGE_CASE_ROWS
    )
    assert {row["length"] for row in pieces if row["doc_id"] in (3, 4)} == {1}
    assert sum(row["length"] for row in pieces if row["doc_id"] == 6) > 400_000
