"""Tests for the predefined corpus queries on the sample tables."""

from __future__ import annotations

import math
import struct
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from dwellrank.llm import queries, sql
from dwellrank.llm.corpus import held_out, read_table
from tests.compare import assert_rows_equal
from tests.llm.corpora import words_of


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, sql.EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, sql.URL_VERDICTS_SQL),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(statement)
        result = query(spark, data_dir)
        assert result.columns == [column[0] for column in cursor.description]
        assert_rows_equal(result, cursor.fetchall())


def test_storage_and_sequence_packing_preserve_all_tokens(
    spark, data_dir, texts, whole_ids
):
    token_ids = [whole_ids(text) for text in texts.values()]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    lengths = list(map(len, token_ids))
    assert_rows_equal(
        queries.stored_tokens(spark, data_dir),
        zip(texts, accumulate(lengths, initial=0), lengths, checksums),
    )

    seq_lengths = [
        row[1]
        for row in queries.packed_pieces(spark, data_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    ]
    assert sum(seq_lengths) == sum(lengths) and max(seq_lengths) <= 4096
    assert len(seq_lengths) <= 1.01 * math.ceil(sum(lengths) / 4096)


def test_classifiers_have_high_recall_and_precision_on_held_out_labels(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    labels = read_table(spark, data_dir, "labels")
    toxicity = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id")
    quality = queries.quality_grades(spark, data_dir).join(labels, "doc_id")
    for scored, label, prediction in (
        (toxicity, "toxic", "predicted"),
        (quality, "1 - quality", "int(NOT kept)"),
    ):
        confusion = Counter(
            map(
                tuple, scored.filter("held_out").selectExpr(label, prediction).collect()
            )
        )
        assert (
            confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.85
            and confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.95
        )


def test_held_out_labels_do_not_leak_into_toxicity_model(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    flipped = labels.withColumn(
        "toxic", when(held_out(5), 1 - col("toxic")).otherwise(col("toxic"))
    )
    baseline = queries.train_toxicity_model(docs, labels)
    retrained = queries.train_toxicity_model(docs.repartition(3), flipped)
    assert (baseline.terms.tolist(), baseline.weights.tolist()) == (
        retrained.terms.tolist(),
        retrained.weights.tolist(),
    )


def test_language_model_reports_unigram_baseline_and_outperforms_it_on_held_out_text(
    spark, data_dir, texts
):
    tokens = {doc_id: [*words_of(text), ""] for doc_id, text in texts.items()}
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts
    }
    counts = Counter(
        token
        for doc_id, doc in tokens.items()
        if not is_held_out[doc_id]
        for token in doc
    )
    n_train = counts.total()
    normalizer = n_train + 0.1 * (len(counts) + 1)
    baseline = {
        i: sum(math.log10((counts[token] + 0.1) / normalizer) for token in doc)
        for i, doc in tokens.items()
    }
    expected = [
        (
            i,
            is_held_out[i],
            len(doc),
            sum(t in counts for t in doc),
            n_train,
            baseline[i],
        )
        for i, doc in tokens.items()
    ]
    scores = queries.language_model_scores(spark, data_dir).collect()
    assert_rows_equal([row[:-1] for row in scores], expected)
    assert (
        0
        > sum(row.score for row in scores if row.held_out)
        > sum(row.base_score for row in scores if row.held_out)
    )
