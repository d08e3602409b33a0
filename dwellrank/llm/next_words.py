"""Count next-word occurrences per context, sharded according to corpus size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellrank.llm.arrays import factorize, argsort_pairs, configure_memory_reuse
from dwellrank.llm.blocks import block_schema, pack_by_shard, entries, pack_blocks
from dwellrank.llm.contexts import ROOT, Contexts, Tokens
from dwellrank.llm.corpus import select_texts
from dwellrank.llm.words import slice_batches

COUNT_BLOCK_SCHEMA = f"shard int, {block_schema('word', 'state', 'n')}"
# Words that follow more contexts than this within one slice are salted across shards to avoid aggregation skew.
_HOT_WORD_THRESHOLD = 32
_STATE_MASK = 0xFFFFFFFF
_ENTRIES_PER_BLOCK = 4096


@dataclass(frozen=True)
class ShardCounts:
    """Aggregated counts for one shard.

    ``cells`` holds sorted composite keys, each packing an index into the sorted ``vocabulary`` and a state.
    """

    vocabulary: np.ndarray
    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_blocks(cls, batches: Iterable[pa.RecordBatch]) -> ShardCounts:
        configure_memory_reuse()
        batches = list(batches)
        words, states, counts = (
            np.concatenate(
                [np.empty(0, np.int64), *(entries(batch, name) for batch in batches)]
            )
            for name in ("word", "state", "n")
        )
        codes, unique_words = factorize(words)
        vocabulary, ranks = np.unique(unique_words, return_inverse=True)
        return cls._summing(vocabulary, ranks[codes] << 32 | states, counts)

    @classmethod
    def _summing(
        cls, vocabulary: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> ShardCounts:
        order = argsort_pairs(keys >> 32, keys & _STATE_MASK)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return cls(
            vocabulary,
            keys[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    @property
    def words(self) -> np.ndarray:
        return self.vocabulary[self.cells >> 32]

    @property
    def states(self) -> np.ndarray:
        return (self.cells & _STATE_MASK).astype(np.int32)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is missing."""
        return _binary_search(self.vocabulary, words)

    def get(self, codes: np.ndarray, states: np.ndarray | int) -> np.ndarray:
        indices = _binary_search(self.cells, codes << 32 | states)
        sums = np.zeros(len(indices), np.int64)
        sums[indices >= 0] = self.sums[indices[indices >= 0]]
        return sums

    def with_suffixes(self, parents: np.ndarray) -> ShardCounts:
        """Roll up each context's next-word counts into all of its suffixes."""
        keys, sums = [self.cells], [self.sums]
        while (non_root := keys[-1] & _STATE_MASK != ROOT).any():
            child_keys = keys[-1][non_root]
            keys.append(child_keys & ~_STATE_MASK | parents[child_keys & _STATE_MASK])
            sums.append(sums[-1][non_root])
        return self._summing(
            self.vocabulary, np.concatenate(keys), np.concatenate(sums)
        )


def count_next_words(docs: DataFrame, contexts: Contexts, n_shards: int) -> DataFrame:
    """Return blocks of ``(word, state, n, parent_n)``: each word's count after a context and after its parent.

    The first shuffle aggregates the per-slice counts, with hot words salted. The second repartitions by word to
    co-locate each word's totals, of which there is at most one per context.
    """

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = Tokens(batch["text"])
            codes, vocabulary = factorize(tokens.words)
            keys, counts = np.unique(
                codes << 32 | contexts.longest(tokens), return_counts=True
            )
            codes = keys >> 32
            states = (keys & _STATE_MASK).astype(np.int32)
            words = vocabulary[codes]
            is_hot = np.bincount(codes)[codes] > _HOT_WORD_THRESHOLD
            yield pa.record_batch(
                pack_by_shard(
                    (words + is_hot * states) % n_shards,
                    word=words,
                    state=states,
                    n=counts,
                )
            )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = ShardCounts.of_blocks(batches)
        yield pa.record_batch(
            pack_by_shard(
                counts.words % n_shards,
                word=counts.words,
                state=counts.states,
                n=counts.sums,
            )
        )

    def finalize_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ShardCounts.of_blocks(batches).with_suffixes(contexts.parents)
        parent_counts = counts.get(counts.cells >> 32, contexts.parents[counts.states])
        offsets = np.append(
            np.arange(0, len(parent_counts), _ENTRIES_PER_BLOCK), len(parent_counts)
        )
        yield pa.record_batch(
            pack_blocks(
                offsets,
                word=counts.words,
                state=counts.states,
                n=counts.sums,
                parent_n=parent_counts,
            )
        )

    partial_counts = (
        select_texts(docs)
        .mapInArrow(count_slices, COUNT_BLOCK_SCHEMA)
        .repartitionById(n_shards, "shard")
    )
    by_word = partial_counts.mapInArrow(
        merge_partial_counts, COUNT_BLOCK_SCHEMA
    ).repartitionById(n_shards, "shard")
    return by_word.mapInArrow(
        finalize_counts, block_schema("word", "state", "n", "parent_n")
    )


def _binary_search(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)
