"""Splitting and slicing inside a task."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellrank.llm.minhash import SimilarityConfig
from dwellrank.llm.words import (
    SLICE_BYTES,
    SLICE_ROWS,
    Words,
    hash_words,
    slice_batches,
)
from tests.llm.corpora import words_of


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\u00a0", max_size=12), max_size=6))
def test_words_are_cut_at_ascii_white_space_only(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    found = [
        words.vocabulary.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.offsets)
    ]
    assert found == [words_of(text) for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAb  ", max_size=16), min_size=1, max_size=6), st.integers(1, 5)
)
def test_hashed_shingle_sets_overlap_like_the_real_ones(texts, width):
    values, offsets = SimilarityConfig(shingle_words=width).sets_of(pa.array(texts))
    hashed = [values[start:end].tolist() for start, end in pairwise(offsets)]
    real = [
        {
            tuple(words[at : at + width])
            for at in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    assert list(map(len, hashed)) == list(map(len, real))
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in real for b in real
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é \n", max_size=40), max_size=6))
def test_hashed_words_are_equal_where_the_words_are(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in words_of(text)]
    assert [end - start for start, end in pairwise(offsets)] == [
        len(words_of(text)) for text in texts
    ]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_every_byte_of_a_word_and_its_place_count_for_the_hash():
    words = {
        f"{fill * left}b{fill * right}"
        for fill in "a\x00"
        for left in range(40)
        for right in range(40)
    }
    words |= {"x" * 100_000 + end for end in ("", "x", "y")}
    assert len(set(hash_words(pa.array(sorted(words)))[0])) == len(words)


def test_slices_are_bounded_and_lose_no_row():
    texts = [""] * 70_000 + ["x" * (SLICE_BYTES * 2)] + ["y" * 1000] * 9000
    parts = list(
        slice_batches(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": pa.array([], pa.string())}),
            ]
        )
    )
    assert [text for part in parts for text in part["text"].to_pylist()] == texts
    assert all(0 < len(part) <= SLICE_ROWS for part in parts)
    assert all(
        sum(map(len, part["text"].to_pylist()[:-1])) <= SLICE_BYTES for part in parts
    )
