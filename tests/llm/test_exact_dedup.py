"""Tests for streaming exact deduplication."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql.functions import length

from dwellrank.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates, sha256
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, expected_passthrough_rows

DELIVERIES = [
    [*EDGE_CASE_ROWS, (1, "alpha"), (2, "Alpha "), (9, "beta")],
    [(5, "alpha"), (3, "beta"), (4, "gamma!")],
    [(0, "alpha"), (7, None), (8, "gamma!")],
]


def expected_decisions(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    max_ids = {
        text: max((i for i in group if i is not None), default=None)
        for text, group in ids_by_text.items()
    }
    return [
        (i, max_ids[text or ""], len(ids_by_text[text or ""]), i == max_ids[text or ""])
        for i, text in rows
    ]


def text_length(text):
    """Return the text length as a weak digest, so "Alpha " collides with "gamma!" from a later batch."""
    return length(text).cast("string")


@pytest.mark.parametrize("digest", [sha256, text_length])
def test_detects_duplicates_across_batches_restarts_and_replays(
    spark, folder, tmp_path, digest
):
    source_path = (folder / "raw texts").path
    ingested_rows = []
    for batch_id, batch in enumerate(DELIVERIES):
        documents(spark, batch).write.mode("append").parquet(source_path)
        ingested_rows += batch
        deduplicator = ExactDeduplicator(source_path, folder / "state", digest)
        deduplicator.catch_up()
        if batch_id == 1:
            for commit_file in (tmp_path / "state" / "checkpoints").glob(
                "*/commits/*1*"
            ):
                commit_file.unlink()
    assert_rows_equal(
        deduplicator.decisions().drop("digest", "key"),
        expected_decisions(ingested_rows),
    )


def test_state_uses_rocksdb_and_stores_locator_instead_of_text(spark, folder, set_conf):
    documents(spark, [(1, "same"), (2, "same")]).coalesce(1).write.parquet(
        (folder / "in").path
    )
    ExactDeduplicator((folder / "in").path, folder).catch_up()
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    set_conf("spark.sql.streaming.stateStore.providerClass", provider)
    [state] = (
        spark.read.format("statestore")
        .load((folder / "checkpoints" / "state").path)
        .collect()
    )
    keep_id, group_size, (_, locator) = state.value
    assert (state.key.digest, keep_id, group_size, locator.row) == (
        hashlib.sha256(b"same").hexdigest(),
        2,
        2,
        0,
    )
    assert "/in/part-" in locator.file


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(odd_docs):
    expected = {
        row
        for row, decision in zip(EDGE_CASE_ROWS, expected_decisions(EDGE_CASE_ROWS))
        if decision[-1]
    }
    assert_rows_equal(
        drop_exact_duplicates(odd_docs), expected_passthrough_rows(expected)
    )


def test_empty_input_returns_no_rows_and_preserves_schema(no_docs):
    result = drop_exact_duplicates(no_docs)
    assert (result.dtypes, result.count()) == (no_docs.dtypes, 0)
