"""Frequent word contexts in a corpus, which form the trunk of a suffix tree. ``branches`` handles the rest.

Each token has one context of each length, so at most ``1 / min_share`` contexts of a given length can each precede
``min_share`` of all tokens. This bound holds for any corpus, so the contexts are small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from dwellrank.llm.arrays import (
    hash_pairs,
    factorize,
    offsets_to_positions,
    lookup_indices,
    configure_memory_reuse,
)
from dwellrank.llm.corpus import staged, select_texts
from dwellrank.llm.words import hash_words, slice_batches

ROOT = 0
_END_TOKEN = 1


class Tokens:
    """Hashes of lowercased words, with an end token after each text. In contexts, it doubles as the start token."""

    def __init__(self, texts: pa.Array) -> None:
        configure_memory_reuse()
        hashes, offsets = hash_words(pc.ascii_lower(texts))
        self.words = np.insert(hashes, offsets[1:], _END_TOKEN)
        self.offsets = offsets + np.arange(len(offsets))
        self._places = offsets_to_positions(self.offsets)

    def can_look_back(self, positions: np.ndarray, depth: int) -> np.ndarray:
        return self._places[positions] >= depth - 1

    def longest_depths(self, max_depth: int) -> np.ndarray:
        return np.minimum(self._places + 1, max_depth)

    def word_before(self, positions: np.ndarray, depth: int) -> np.ndarray:
        # Index -1 wraps to the last text's end token, which acts as the first text's start token.
        return self.words[positions - depth]


@dataclass(frozen=True)
class Contexts:
    """Contexts indexed in order of length, starting at the empty ``ROOT``. A context's parent omits its oldest word."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    oldest_words: np.ndarray

    def of_words(self, tokens: Tokens) -> np.ndarray:
        """Return the unigram context ID of each token's word, or ``ROOT`` if it has none."""
        return lookup_indices(self.oldest_words[self.depths == 1], tokens.words) + 1

    def longest(
        self, tokens: Tokens, unigram_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the ID of the longest matching context preceding each token."""
        states = np.roll(
            self.of_words(tokens) if unigram_ids is None else unigram_ids, 1
        )
        is_parent = (
            np.bincount(self.parents[self.depths > 1], minlength=len(self.keys)) > 0
        )
        positions = np.flatnonzero(is_parent[states])
        for depth in range(2, self.depths[-1] + 1):
            positions = positions[tokens.can_look_back(positions, depth)]
            start, end = np.searchsorted(self.depths, [depth, depth + 1])
            keys = hash_pairs(
                self.keys[states[positions]], tokens.word_before(positions, depth)
            )
            context_idx = lookup_indices(self.keys[start:end], keys)
            matched = np.flatnonzero(context_idx >= 0)
            positions = positions[matched]
            states[positions] = start + context_idx[matched]
        return states


def find_frequent_contexts(
    docs: DataFrame, max_depth: int, min_share: float, min_count: int
) -> tuple[Contexts, int]:
    """Return all contexts that meet both thresholds, plus some that nearly do, and the total token count.

    Each batch slice emits only contexts with a local share of at least ``min_share / 2``. The summed counts therefore
    undercount by less than half the threshold, so a context that falls short by more than that cannot qualify.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = Tokens(batch["text"])
            for columns in _count_contexts(
                tokens, max_depth, min_share / 2 * len(tokens.words)
            ):
                yield pa.record_batch(columns, ["key", "parent", "word", "depth", "n"])

    counts_df = select_texts(docs).mapInArrow(
        emit_partial_counts, "key long, parent long, word long, depth long, n long"
    )
    totals_df = counts_df.groupBy("key", "parent", "word", "depth").agg(
        F.sum("n").alias("n")
    )
    staged_totals = staged(
        totals_df, n_tokens=expr("coalesce(sum(if(depth = 0, n, 0)), 0)")
    )
    n_tokens = staged_totals.measures["n_tokens"]
    threshold = max(min_count, min_share * n_tokens) - min_share / 2 * n_tokens
    table = staged_totals.rows.filter(
        (col("depth") > 0) & (col("n") >= threshold)
    ).toArrow()
    staged_totals.discard()
    table = table.sort_by([("depth", "ascending"), ("key", "ascending")])
    keys, parent_keys, words, depths = (
        np.append(0, table[name].to_numpy())
        for name in ("key", "parent", "word", "depth")
    )
    return Contexts(keys, lookup_indices(keys, parent_keys), depths, words), n_tokens


def _count_contexts(tokens: Tokens, max_depth: int, min_count: float) -> Iterator[list]:
    """Yield the key, parent key, oldest word, depth and count of contexts preceding at least ``min_count`` tokens."""
    word_ids, vocabulary = factorize(tokens.words)
    yield [[0], [0], [0], [0], [len(word_ids)]]
    # Context IDs are assigned per depth. At depth 1 they are just the word IDs.
    positions = np.arange(len(word_ids))
    context_ids = np.roll(word_ids, 1)
    parent_keys, words = np.zeros_like(vocabulary), vocabulary
    for depth in range(1, max_depth + 1):
        keys, counts = hash_pairs(parent_keys, words), np.bincount(
            context_ids, minlength=len(words)
        )
        is_frequent = counts >= min_count
        yield [
            column[is_frequent]
            for column in (keys, parent_keys, words, np.full_like(keys, depth), counts)
        ]

        # Apriori pruning: a longer context can be frequent only if both its prefix and its suffix are frequent.
        is_active = np.zeros(len(word_ids), bool)
        is_active[positions] = is_frequent[context_ids]
        can_extend = (
            is_active[positions]
            & is_active[positions - 1]
            & tokens.can_look_back(positions, depth + 1)
        )
        positions = positions[can_extend]
        context_ids, packed_pairs = factorize(
            context_ids[can_extend] << 32 | word_ids[positions - depth - 1]
        )
        parent_keys, words = (
            keys[packed_pairs >> 32],
            vocabulary[packed_pairs & 0xFFFFFFFF],
        )
