"""Tests for packing document pieces into token sequences."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellrank.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_runs,
)
from dwellrank.session import inline_rows
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words

PIECES_SCHEMA = "doc_id long, piece int, length long"


def pack_sequentially(lengths, capacity):
    large_lengths = sorted((n for n in lengths if 3 * n > capacity), reverse=True)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if best_fit := next(
            (n for n in large_lengths if n + bins[-1][0] <= capacity), None
        ):
            large_lengths.remove(best_fit)
            bins[-1].append(best_fit)
    for n in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            contents for contents in bins if sum(contents) + n <= capacity
        ]:
            max(candidate_bins, key=sum).append(n)
        else:
            bins.append([n])
    return sorted(map(sum, bins))


def validated_sequence_lengths(placements):
    """Assert that ``(sequence_id, offset, length)`` rows are contiguous and return the sorted sequence lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return sorted(end_offsets.values())


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(1, 30) | st.sampled_from([1, 7, 10, 11, 15]), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    placements = [
        (first_sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, first_rank, end_rank, per_sequence, first_sequence, offset in plan_runs(
            Counter(lengths), 30
        )
        for n in range(end_rank - first_rank)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert validated_sequence_lengths(placements) == pack_sequentially(lengths, 30)


def test_plan_size_is_bounded_regardless_of_piece_count():
    rng = random.Random(0)
    assert (
        len(plan_runs({n: rng.randrange(1, 10**10 // n) for n in range(1, 4097)}, 4096))
        < 4096 * 12
    )


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, encoder, whole_ids):
    rng = random.Random(2)
    boundary_rows = [(500, "a " * 255), (501, "a " * 256), (502, "a " * 511)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *((n, " ".join(random_words(rng, rng.randrange(150)))) for n in range(100)),
    ]
    packed = pack_pieces(split_into_pieces(documents(spark, rows), encoder, 256), 256)
    pieces = packed.collect()

    expected = []
    for doc_id, text in rows:
        ids = whole_ids(text)
        for start in range(0, len(ids), 256):
            piece_ids = ids[start : start + 256]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids))
            expected.append(
                (doc_id, start // 256, start, len(piece_ids), checksum, piece_ids)
            )
    assert_rows_equal([piece[:6] for piece in pieces], expected)
    lengths = [piece.length for piece in pieces]
    assert validated_sequence_lengths(
        (p.sequence_id, p.offset, p.length) for p in pieces
    ) == pack_sequentially(lengths, 256)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset : p.offset + p.length] == p.ids
        for p in pieces
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    lengths = [7] * 3000 + [n % 100 + 1 for n in range(500)]
    pieces = inline_rows(
        spark, PIECES_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    packed = pack_pieces(pieces.repartition(2), 100).collect()
    assert validated_sequence_lengths(
        (p.sequence_id, p.offset, p.length) for p in packed
    ) == pack_sequentially(lengths, 100)
    assert_rows_equal(pack_pieces(pieces.repartition(5), 100), packed)


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark, encoder, no_docs):
    assert pack_pieces(split_into_pieces(no_docs, encoder, 8), 8).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(inline_rows(spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, None)]), 8)
