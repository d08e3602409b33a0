"""A probabilistic suffix tree language model (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

States are variable-length word contexts. A context seen at least ``min_count`` times is retained if its next-word
distribution diverges from that of its parent (the context without its oldest word). The divergence uses a
leave-one-out estimate, since the plug-in estimate is large for any sparse context. Suffixes of a retained context
are also retained.

The root is a unigram model with additive smoothing. Every other state discounts its counts and redistributes the
freed probability mass to unseen words, in proportion to their probability in the parent. Each token is scored in
the longest state that precedes it.

A bounded number of the most frequent states is sent to every task. Their next-word counts and all remaining states
(the branches) grow with the corpus and are stored in sharded tables.

Texts are split on ASCII whitespace, with A-Z lowercased, each word represented by a 64-bit hash, and one end token
appended. A null or empty text has only the end token. Duplicate rows are counted and scored once per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellrank.llm.blocks import entries
from dwellrank.llm.branches import Branches, BranchRouter, grow_branches, prune_branches
from dwellrank.llm.contexts import ROOT, Contexts, find_frequent_contexts
from dwellrank.llm.corpus import staged
from dwellrank.llm.divergence import (
    SUM_COLUMNS,
    TreeSettings,
    compute_backoffs_and_keep_mask,
    compute_context_sums,
)
from dwellrank.llm.next_words import ShardCounts, count_next_words
from dwellrank.session import task_count


@dataclass(frozen=True)
class States:
    """Discounting and backoff parameters for each context.

    A word seen ``n`` times has probability ``(n - discount) / total``, and an unseen word has ``backoff`` times its
    probability in the parent. ``stand_in`` maps each context to its longest retained suffix.
    """

    contexts: Contexts
    totals: np.ndarray
    discounts: np.ndarray
    backoffs: np.ndarray
    stand_in: np.ndarray

    def probabilities(
        self,
        counts: ShardCounts,
        codes: np.ndarray,
        states: np.ndarray,
        root_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each word's probability in its state, backing off as far as ``root_probs`` for unseen words."""
        probs = root_probs.copy()
        backoff_weights = np.ones(len(codes))
        pending = np.arange(len(codes))
        while (non_root := states != ROOT).any():
            pending = pending[non_root]
            states = states[non_root]
            n = counts.get(codes[pending], states)
            seen = n > 0
            probs[pending[seen]] = (
                n[seen] - self.discounts[states[seen]]
            ) / self.totals[states[seen]]
            pending, states = pending[~seen], states[~seen]
            backoff_weights[pending] *= self.backoffs[states]
            states = self.contexts.parents[states]
        return backoff_weights * probs


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. ``next_words`` holds blocks of ``(word, state, n)``; ``n_tokens`` is the training token count."""

    states: States
    next_words: DataFrame
    n_tokens: int
    n_shards: int
    branches: Branches


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit on all tokens in ``docs``. A tree fitted on an empty corpus assigns probability 1 to every token."""
    contexts, n_tokens = find_frequent_contexts(
        docs, settings.max_depth, settings.min_share, settings.min_count
    )
    max_shard_tokens = settings.tokens_per_shard
    n_shards = task_count(
        docs.sparkSession,
        n_tokens,
        fewest=max_shard_tokens // 20 + 1,
        most=max_shard_tokens,
    )
    router = BranchRouter(contexts, settings.max_depth, n_shards)
    staged_waves = [
        staged(grow_branches(docs, wave, settings.min_count)) for wave in router.waves()
    ]
    count_blocks = staged(count_next_words(docs, contexts, n_shards)).rows
    sums = _aggregate_context_sums(count_blocks, contexts, settings)
    next_words = count_blocks.drop("parent_n")
    totals = sums["tokens"].copy()
    totals[ROOT] += settings.pseudocount * (sums["words"][ROOT] + 1)
    candidate_branches = reduce(
        DataFrame.unionByName, (wave.rows for wave in staged_waves)
    )
    branches = prune_branches(candidate_branches, next_words, router, totals, settings)
    for wave in staged_waves:
        wave.discard()
    states = _prune_contexts(contexts, sums, totals, branches.stems, settings)
    return SuffixTree(states, next_words, n_tokens, n_shards, branches)


def _aggregate_context_sums(
    next_words: DataFrame, contexts: Contexts, settings: TreeSettings
) -> dict[str, np.ndarray]:
    """Aggregate next-word statistics per context and collect them to the driver."""
    n_states = len(contexts.keys)
    parent_discounts = settings.discounts(contexts.depths - 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(SUM_COLUMNS), n_states))
        for batch in batches:
            states, counts, parent_counts = (
                entries(batch, name) for name in ("state", "n", "parent_n")
            )
            sums += list(
                compute_context_sums(
                    states, counts, parent_counts, parent_discounts, settings
                ).values()
            )
        seen_states = np.flatnonzero(sums[0])
        yield pa.record_batch(
            [seen_states, *(row[seen_states] for row in sums)], ["state", *SUM_COLUMNS]
        )

    partial_sums = next_words.mapInArrow(
        aggregate_partition,
        "state long, " + ", ".join(f"{name} double" for name in SUM_COLUMNS),
    )
    table = (
        partial_sums.groupBy("state")
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
        .toArrow()
    )
    states = table["state"].to_numpy()
    return {
        name: np.bincount(states, table[name].to_numpy(), n_states).astype(float)
        for name in SUM_COLUMNS
    }


def _prune_contexts(
    contexts: Contexts,
    sums: dict[str, np.ndarray],
    totals: np.ndarray,
    branch_suffixes: np.ndarray,
    settings: TreeSettings,
) -> States:
    """Prune contexts by count and divergence, always keeping ``branch_suffixes`` (suffixes of retained branches)."""
    parents = contexts.parents
    token_counts = sums["tokens"]
    discounts = settings.discounts(contexts.depths)
    candidates = np.flatnonzero(
        (token_counts >= settings.min_count) & (contexts.depths > 0)
    )
    parent_idx = parents[candidates]
    candidate_sums = {name: values[candidates] for name, values in sums.items()}
    backoffs = np.ones(len(token_counts))
    retained = np.zeros(len(token_counts), bool)
    backoffs[candidates], retained[candidates] = compute_backoffs_and_keep_mask(
        candidate_sums, totals[parent_idx], discounts[parent_idx], settings
    )
    retained[branch_suffixes] = True

    fallback_states = np.arange(len(token_counts))
    for _ in range(settings.max_depth):
        retained[parents[retained]] = True
    for _ in range(settings.max_depth):
        fallback_states = np.where(
            retained[fallback_states], fallback_states, parents[fallback_states]
        )
    return States(contexts, totals, discounts, backoffs, fallback_states)
