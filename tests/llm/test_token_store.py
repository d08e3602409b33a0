"""Tests for document tokenization and the Parquet token store."""

from __future__ import annotations

import os
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dwellrank.llm.queries import TOKENIZER_FILE
from dwellrank.llm.token_store import StorageLayout, read_tokens, write_tokens
from dwellrank.llm.tokenizing import TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words


def encode(encoder, texts):
    [(_, ids, offsets)] = encoder.encode(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.text("aS's` \n\u0301\u00a0Σ1."), min_size=1, max_size=4
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoder, whole_ids, texts):
    assert encode(encoder, texts) == [whole_ids(text) for text in texts]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_handles_full_cache_and_whitespace_preserving_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    small_cache_encoder = TextEncoder(spark, path, end_id=7, remembered_words=20)
    tokenizer = Tokenizer.from_file(path)
    for seed in range(5):
        text = "  ".join(random_words(random.Random(seed), 60))
        assert encode(small_cache_encoder, [text, ""]) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7],
            [7],
        ]


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, folder, encoder, whole_ids, odd_docs
):
    write_tokens(odd_docs, (folder / "ids").path, encoder)
    stored = sorted(
        read_tokens(spark, (folder / "ids").path).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored] == [None] * 3 + sorted(
        i for i, _ in EDGE_CASE_ROWS if i is not None
    )
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )
    expected = [
        (doc_id, len(whole_ids(text)), whole_ids(text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(
        ((row.doc_id, row.n_tokens, row.ids) for row in stored), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("encoding", "named"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, capsys, encoder, whole_ids, encoding, named
):
    rng = random.Random(1)
    path = str(tmp_path / "ids")
    texts = [" ".join(random_words(rng, 80)) for _ in range(400)]
    layout = StorageLayout(
        encoding, shard_text_bytes=40_000, row_group_documents=20, page_documents=4
    )
    write_tokens(
        documents(spark, rng.sample(list(enumerate(texts)), 400)), path, encoder, layout
    )

    footers = [
        pq.read_metadata(file) for file in sorted((tmp_path / "ids").glob("*.parquet"))
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    assert len(footers) > 1 and max(group.num_rows for group in row_groups) == 20
    assert all(
        prev.column(0).statistics.max < curr.column(0).statistics.min
        for prev, curr in pairwise(row_groups)
    )
    doc_id_column = row_groups[0].column(0)
    ids_column = row_groups[0].column(3)
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and named in ids_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index

    filtered_df = read_tokens(spark, path).filter("doc_id = 333")
    *preceding_ids, expected_ids = map(whole_ids, texts[:334])
    assert filtered_df.first() == (
        333,
        sum(map(len, preceding_ids)),
        len(expected_ids),
        expected_ids,
    )
    filtered_df.drop("ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,333)" in plan and "ids:" not in plan


def test_empty_input_writes_empty_store(spark, folder, encoder, no_docs):
    write_tokens(no_docs, (folder / "ids").path, encoder)
    assert read_tokens(spark, (folder / "ids").path).collect() == []
