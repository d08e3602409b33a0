"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from dwellrank.session import inline_rows
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    inline_rows(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    inline_rows(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(
    spark, tmp_path, monkeypatch, whole_ids
):
    rng = random.Random(17)
    clean = {n: " ".join(random_words(rng, 100)) for n in range(200)}
    toxic = {
        n: " ".join([*random_words(rng, 60), "zorkwit", "zorkwit"])
        for n in range(300, 340)
    }
    question = " ".join(random_words(rng, 20))
    injected = {
        400: clean[0],
        401: clean[1] + " and more",
        402: f"{' '.join(random_words(rng, 80))} {question.upper()}",
    }
    rows = [*EDGE_CASE_ROWS, *(clean | toxic | injected).items()]
    labels = [
        *((n, 1, int(n in toxic)) for n in [*clean, *toxic][::2]),
        (None, 1, 1),
        (3, None, None),
        (300, 1, 1),
    ]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, question), (2, None)])

    stage_inputs = []

    def capture_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == documents(spark, []).dtypes
            stage_inputs.append([row[:2] for row in docs.collect()])
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    removed_ids = [
        {doc_id for doc_id, _ in {*before} - {*after}}
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert removed_ids == [set(toxic), {0, -7, None}, {401}, {402}]
    assert len(stage_inputs[-1]) == len(set(stage_inputs[-1]))
    first_pieces = [
        (piece.doc_id, len(piece.ids), piece.ids)
        for piece in pieces
        if piece.piece == 0
    ]
    assert_rows_equal(
        first_pieces,
        [
            (doc_id, len(ids := whole_ids(text)[:4096]), ids)
            for doc_id, text in stage_inputs[-1]
        ],
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "all null"])
def test_handles_empty_and_all_null_input(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [], [])
    ).count() == len(rows)
