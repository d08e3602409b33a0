"""Score documents with a suffix tree whose count table is too large to broadcast.

Tokens are shuffled to the partitions that hold their counts. Each slice of documents resolves its tokens' states and
packs them into blocks, sharded by word. A task loads its shard's counts, scores the tokens as a stream and returns
partial sums per document, which a final shuffle aggregates by slice. To mitigate skew, shards with frequent words are
replicated across several tasks.

Likewise, a token that may match a longer state in a branch is sent to that shard, which returns a score adjustment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, xxhash64

from dwellrank.llm.arrays import (
    to_list_array,
    factorize,
    lengths_to_offsets,
    argsort_pairs,
    offsets_to_row_indices,
    offsets_to_positions,
)
from dwellrank.llm.blocks import (
    block_schema,
    pack_by_shard,
    entries,
    get_entry_offsets,
    pack_blocks,
)
from dwellrank.llm.branches import PATH_COLUMNS, FactorShard, BranchRouter
from dwellrank.llm.contexts import ROOT, Tokens
from dwellrank.llm.corpus import staged, select_texts
from dwellrank.llm.next_words import COUNT_BLOCK_SCHEMA, ShardCounts
from dwellrank.llm.suffix_tree import States, SuffixTree
from dwellrank.llm.words import slice_batches
from dwellrank.operators.skew import lookup_join

_DOCUMENT_COLUMNS = ("doc_id", "content", "n_tokens")
_SLICE_SCHEMA = "slice long, " + ", ".join(
    f"{name} array<long>" for name in _DOCUMENT_COLUMNS
)
_PARTIAL_SCORES_SCHEMA = f"{_SLICE_SCHEMA}, shard int, {block_schema('row', 'n_known', 'base_score', 'score')}"
_SCORES_SCHEMA = "doc_id long, content long, n_tokens long, n_known long, base_score double, score double"


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row.

    ``score`` is the log10 probability of the text, ``base_score`` is the same using only the root state, and
    ``n_known`` counts the tokens that occur in the training text.
    """
    trunk = _TrunkScorer(tree.states, _shard_task_offsets(tree))
    trunk_scores = staged(
        _score_by_shard(
            docs,
            tree.next_words.mapInArrow(trunk.deal_counts, COUNT_BLOCK_SCHEMA),
            trunk,
        )
    )
    join_keys = ["doc_id", "content"]
    wave_scores = []
    routers = tree.branches.router.waves()
    for router in routers:
        factors = tree.branches.factors.filter(
            col("shard") % len(routers) == router.wave
        )
        wave_scores.append(
            staged(
                _score_by_shard(docs, factors, _BranchScorer(router)).select(
                    *join_keys, "score"
                )
            )
        )
    # Duplicate rows have identical sums, so deduplicate to apply each adjustment only once per row.
    branch_scores = reduce(
        DataFrame.unionByName,
        (wave.rows.dropDuplicates(join_keys) for wave in wave_scores),
    )
    adjustments = branch_scores.groupBy(join_keys).agg(F.sum("score").alias("added"))
    joined = lookup_join(
        trunk_scores.rows, adjustments, join_keys, "left", match_nulls=True
    )
    score_expr = "score + coalesce(added, 0) AS score"
    scores = staged(
        joined.selectExpr("doc_id", "n_tokens", "n_known", "base_score", score_expr)
    )
    for intermediate in (trunk_scores, *wave_scores):
        intermediate.discard()
    return scores.rows


def _score_by_shard(
    docs: DataFrame, model: DataFrame, scorer: _TrunkScorer | _BranchScorer
) -> DataFrame:
    """Co-partition the documents' tokens with the blocks of ``model``, score them and aggregate per document."""
    # Documents are identified by slice and row. Sorting keeps both deterministic across task retries.
    sorted_docs = (
        select_texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("content", xxhash64("text"))
    )
    requests = sorted_docs.mapInArrow(
        scorer.ask, f"shard int, {block_schema(*scorer.asked)}, {_SLICE_SCHEMA}"
    )
    partitioned = model.unionByName(requests, allowMissingColumns=True).repartitionById(
        scorer.n_tasks, "shard"
    )
    partial_scores = partitioned.sortWithinPartitions(
        asc_nulls_first("slice")
    ).mapInArrow(scorer.answer, _PARTIAL_SCORES_SCHEMA)
    return partial_scores.groupBy("slice").applyInArrow(_add_up, _SCORES_SCHEMA)


def _shard_task_offsets(tree: SuffixTree) -> np.ndarray:
    """Return each shard's first task index, allocating tasks in proportion to the shard's training token count."""
    contexts = tree.states.contexts
    # A word's frequency equals its count as a context, so single-word states give the load of all frequent words.
    is_unigram = contexts.depths == 1
    loads = np.bincount(
        contexts.oldest_words[is_unigram] % tree.n_shards,
        tree.states.totals[is_unigram],
        tree.n_shards,
    )
    loads = loads + (tree.n_tokens - loads.sum()) / tree.n_shards
    return lengths_to_offsets(
        np.maximum(np.rint(loads / max(loads.mean(), 1)), 1).astype(np.int64)
    )


@dataclass(frozen=True)
class _TrunkScorer:
    states: States
    first_tasks: np.ndarray
    asked = ("word", "state", "row")

    @property
    def n_tasks(self) -> int:
        return int(self.first_tasks[-1])

    def deal_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate the counts of the retained states to every task of their shard."""
        tasks_per_shard = np.diff(self.first_tasks)
        for batch in batches:
            states = entries(batch, "state")
            is_retained = self.states.stand_in[states] == states
            columns = {
                name: entries(batch, name)[is_retained]
                for name in ("word", "state", "n")
            }
            blocks = pa.record_batch(
                pack_by_shard(columns["word"] % len(tasks_per_shard), **columns)
            )
            shards = blocks["shard"].to_numpy()
            replica_offsets = lengths_to_offsets(tasks_per_shard[shards])
            tasks = self.first_tasks[shards][
                offsets_to_row_indices(replica_offsets)
            ] + offsets_to_positions(replica_offsets)
            yield blocks.take(offsets_to_row_indices(replica_offsets)).set_column(
                0, "shard", pa.array(tasks, pa.int32())
            )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tasks_per_shard = np.diff(self.first_tasks)
        partition_id = TaskContext.get().partitionId()
        for slice_idx, batch in enumerate(slice_batches(batches)):
            tokens = Tokens(batch["text"])
            states = self.states.stand_in[self.states.contexts.longest(tokens)]
            # Sorting by word hash, even just its leading bits, improves compression and makes lookups sequential.
            order = argsort_pairs((tokens.words >> 40) + (1 << 23), states)
            words = tokens.words[order]
            rows = offsets_to_row_indices(tokens.offsets).astype(np.int16)[order]
            tasks = (
                self.first_tasks[:-1] + (partition_id + slice_idx) % tasks_per_shard
            )[words % len(tasks_per_shard)]
            blocks = pack_by_shard(
                tasks, word=words, state=states.astype(np.int32)[order], row=rows
            )
            yield _build_request_batch(blocks, batch, tokens, slice_idx)

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score_requests(batches, ShardCounts.of_blocks, self._sums)

    def _sums(self, counts: ShardCounts, requests: pa.RecordBatch) -> pa.RecordBatch:
        words = entries(requests, "word")
        states = entries(requests, "state")
        # Look up each run of identical words only once.
        run_offsets = np.flatnonzero(
            np.concatenate([[True], words[1:] != words[:-1], [True]])
        )
        run_ids = offsets_to_row_indices(run_offsets)
        codes = counts.codes(words[run_offsets[:-1]])
        root_counts = counts.get(codes, ROOT)
        root_probs = (root_counts - self.states.discounts[ROOT]) / self.states.totals[
            ROOT
        ]
        state_probs = self.states.probabilities(
            counts, codes[run_ids], states, root_probs[run_ids]
        )
        scores = {
            "base_score": np.log10(root_probs)[run_ids],
            "score": np.log10(state_probs),
        }
        return _sum_by_document(requests, n_known=(root_counts > 0)[run_ids], **scores)


@dataclass(frozen=True)
class _BranchScorer:
    router: BranchRouter
    asked = (*PATH_COLUMNS, "row")

    @property
    def n_tasks(self) -> int:
        return self.router.n_shards

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_idx, batch in enumerate(slice_batches(batches)):
            tokens = Tokens(batch["text"])
            yield _build_request_batch(
                self.router.paths(tokens, row=offsets_to_row_indices(tokens.offsets)),
                batch,
                tokens,
                slice_idx,
            )

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score_requests(batches, FactorShard, self._sums)

    def _sums(self, factors: FactorShard, requests: pa.RecordBatch) -> pa.RecordBatch:
        stems, paths = self.router.unpack(requests)
        scores = factors.scores(self.router.trunk.keys[stems], paths)
        zeros = np.zeros(len(stems))
        return _sum_by_document(requests, n_known=zeros, base_score=zeros, score=scores)


def _build_request_batch(
    blocks: dict[str, pa.Array], batch: pa.RecordBatch, tokens: Tokens, slice_idx: int
) -> pa.RecordBatch:
    """Build the request batch for one slice of a task. Only the first block carries the document metadata."""
    n_blocks = len(blocks["shard"])
    metadata_offsets = np.append(0, np.full(n_blocks, len(batch)))
    doc_columns = zip(
        _DOCUMENT_COLUMNS, (batch["doc_id"], batch["content"], np.diff(tokens.offsets))
    )
    metadata = {
        name: to_list_array(values, metadata_offsets) for name, values in doc_columns
    }
    slice_id = TaskContext.get().partitionId() << 32 | slice_idx
    return pa.record_batch(blocks | {"slice": np.full(n_blocks, slice_id)} | metadata)


def _score_requests(
    batches: Iterator[pa.RecordBatch], load_model: Callable, score_batch: Callable
) -> Iterator[pa.RecordBatch]:
    """Load the model shard and score the requests. Model blocks have a null ``slice`` and must come first."""
    model_blocks, model = [], None
    for batch in batches:
        if n_model_rows := batch["slice"].null_count:
            model_blocks.append(batch[:n_model_rows])
        if n_model_rows < len(batch):
            model = model or load_model(model_blocks)
            model_blocks.clear()
            yield score_batch(model, batch[n_model_rows:])


def _sum_by_document(
    requests: pa.RecordBatch, **token_metrics: np.ndarray
) -> pa.RecordBatch:
    # Codes are assigned in order of first appearance, so each block's documents stay contiguous.
    doc_codes, doc_keys = factorize(
        offsets_to_row_indices(get_entry_offsets(requests, "row")) << 16
        | entries(requests, "row")
    )
    sums = {
        name: np.bincount(doc_codes, values) for name, values in token_metrics.items()
    }
    block_offsets = np.searchsorted(doc_keys >> 16, np.arange(len(requests) + 1))
    passthrough = {
        name: requests[name] for name in ("slice", *_DOCUMENT_COLUMNS, "shard")
    }
    return pa.record_batch(
        passthrough | pack_blocks(block_offsets, row=doc_keys & 0xFFFF, **sums)
    )


def _add_up(answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("shard")
    scores = {
        name: answers[name].combine_chunks().flatten() for name in _DOCUMENT_COLUMNS
    }
    for name in ("n_known", "base_score", "score"):
        scores[name] = np.bincount(
            entries(answers, "row"), entries(answers, name), len(scores["doc_id"])
        )
    return pa.table(scores | {"n_known": scores["n_known"].astype(np.int64)})
