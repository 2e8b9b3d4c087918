"""Test each stage on synthetic and edge-case rows, and the full pipeline on the sample corpus."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import read_rows


def test_every_stage_takes_effect(spark, sample_dir, tmp_path, monkeypatch):
    stage_inputs = {}
    docs = read_rows(sample_dir, "documents")
    longest_doc = max(docs, key=lambda doc: doc["n_chars"])
    near_duplicate = longest_doc | {
        "doc_id": len(docs),
        "text": f"{longest_doc['text']} changed",
    }
    pq.write_table(
        pa.Table.from_pylist([*docs, near_duplicate]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )

    def record_stage_input(name, stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [record_stage_input(*stage) for stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, non_toxic, exact_deduped, near_deduped, mixed = map(
        Counter, stage_inputs.values()
    )
    assert (
        set(raw) > set(non_toxic) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert set(mixed.values()) == {1, 2}
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        row.doc_id for row in mixed.elements()
    )

    retained_ids = {row.doc_id for row in non_toxic}
    outcome_counts = Counter(
        (label["toxic"], label["doc_id"] in retained_ids)
        for label in read_rows(sample_dir, "labels")
    )
    assert (
        outcome_counts[1, False] > 2 * outcome_counts[1, True]
        and outcome_counts[0, False] < 0.02 * outcome_counts[0, True]
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_toxic, []),
        (corpus_pipeline.drop_exact_copies, [0, 1, 2, 7, 11]),
        (corpus_pipeline.drop_near_copies, [2, 3, 7, 11, 13, 15]),
    ],
)
def test_filters_drop_expected_edge_case_rows_and_preserve_columns(
    spark, sample_dir, stage, dropped
):
    filtered_df = stage(spark, make_edge_case_documents(spark), sample_dir)
    assert filtered_df.columns == make_edge_case_documents(spark).columns
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(
        r for n, r in enumerate(EDGE_CASE_ROWS) if n not in dropped
    )


def test_removes_near_duplicate_and_retains_distinct_text(spark, sample_dir):
    text = generate_text(0, 3_000)
    docs = documents(
        spark, [(5, text), (2, f"{text} changed"), (9, generate_text(1, 3_000))]
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.drop_near_copies(spark, docs, sample_dir).collect()
    ) == [2, 9]


def test_edge_case_rows_are_mixed_and_packed(spark, sample_dir):
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_edge_case_documents(spark), sample_dir
    )
    assert {row[:4] for row in mixed_df.collect()} <= set(EDGE_CASE_ROWS)
    assert (
        corpus_pipeline.pack_sequences(spark, mixed_df, sample_dir)
        .filter("piece = 0")
        .count()
        == mixed_df.count()
    )


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
