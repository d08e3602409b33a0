"""Sharded processing of the suffix tree contexts that are too numerous to send to every task.

The frequent contexts form the tree's *trunk*. A *branch* is a subtree rooted just outside the trunk: one context plus
all longer contexts that have it as a suffix. Each branch is infrequent, so all of its tokens fit in one shard, where
its contexts are counted and pruned. Its only external input is the count of each of its next words after its *stem*,
the trunk state it is attached to.

A retained context multiplies the word probability assigned by its parent. These factors are stored in log space as
the context's ``backoff`` plus an adjustment for each observed word. The adjustment is split into the context's
``scale`` and the word's ``score``, which is derived from two small counts and so repeats often enough to compress well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from dwellrank.llm.arrays import (
    to_list_array,
    build_index_lookup,
    hash_pairs,
    factorize,
    lengths_to_offsets,
    argsort_pairs,
    lookup_indices,
    configure_memory_reuse,
)
from dwellrank.llm.blocks import (
    concat_entries,
    block_schema,
    pack_by_shard,
    entries,
    pack_blocks,
    argsort_by_shard,
)
from dwellrank.llm.contexts import Contexts, Tokens
from dwellrank.llm.corpus import staged, select_texts
from dwellrank.llm.divergence import (
    TreeSettings,
    compute_backoffs_and_keep_mask,
    compute_context_sums,
)
from dwellrank.llm.words import slice_batches

PATH_COLUMNS = ("state", "path", "rare_word")
_BRANCH_SCHEMA = f"shard int, {block_schema('key', 'parent', 'state', 'size', 'word', 'n', 'parent_n')}"
_KEYED_COUNTS_SCHEMA = f"shard int, {block_schema('key', 'n')}"
_FACTOR_COLUMNS = ("key", "backoff", "scale", "size", "word", "score")
_FACTORS_SCHEMA = (
    f"shard int, {block_schema(*_FACTOR_COLUMNS)}, stems array<long>, marks array<long>"
)
_ENTRIES_PER_BLOCK = 16_384
_BITMAP_SIZE = 1 << 23
# Paths are several times larger than their text, so shards are processed in waves that each free their shuffle data.
_N_WAVES = 2
# Within a block, each path word is encoded as its two-byte trunk context ID. Only words without one are sent as hashes.
_RARE_WORD, _NO_WORD = 0, 0xFFFF


@dataclass(frozen=True)
class BranchRouter:
    """Routes tokens to their branches. A branch whose bit is unset in the ``marks`` bitmap has no retained contexts."""

    trunk: Contexts
    max_depth: int
    n_shards: int
    marks: np.ndarray | None = None
    wave: int = 0

    def waves(self) -> list[BranchRouter]:
        """Return one router per wave. Together they cover every shard exactly once."""
        return [replace(self, wave=wave) for wave in range(_N_WAVES)]

    def paths(self, tokens: Tokens, **token_columns: np.ndarray) -> dict[str, pa.Array]:
        """Build blocks with the stem, *path* and extra columns of each token whose branch belongs to this wave.

        A path is the token's word followed by the words preceding its stem, most recent first, padded with zeros.
        """
        unigram_ids = self.trunk.of_words(tokens)
        stems = self.trunk.longest(tokens, unigram_ids)
        depths = self.trunk.depths[stems]
        n_preceding, prev_positions = (
            tokens.longest_depths(self.max_depth) - depths,
            np.arange(-1, len(stems) - 1) - depths,
        )
        keys = hash_pairs(
            self.trunk.keys[stems], tokens.words.take(prev_positions, mode="wrap")
        )
        shards = keys % self.n_shards
        positions = np.flatnonzero(
            (n_preceding > 0)
            & (np.arange(self.n_shards) % _N_WAVES == self.wave)[shards]
        )
        if self.marks is not None:
            bit_idx = keys[positions] % _BITMAP_SIZE
            positions = positions[(self.marks[bit_idx >> 3] >> (bit_idx & 7) & 1) == 1]
        order, bounds, shard_ids = argsort_by_shard(shards[positions])
        positions = positions[order]

        n_preceding, prev_positions = n_preceding[positions], prev_positions[positions]
        word_idx = np.column_stack(
            [positions, *(prev_positions - step for step in range(self.max_depth))]
        )
        paths = (
            np.where(unigram_ids < _NO_WORD, unigram_ids, _RARE_WORD)
            .astype(np.uint16)
            .take(word_idx, mode="wrap")
        )
        for step in range(1, self.max_depth + 1):
            paths[np.flatnonzero(n_preceding < step), step] = _NO_WORD
        rare_idx = np.flatnonzero(paths == _RARE_WORD)
        extra_columns = {
            name: values[positions] for name, values in token_columns.items()
        }
        return (
            {"shard": shard_ids}
            | pack_blocks(bounds, state=stems[positions], path=paths)
            | pack_blocks(
                np.searchsorted(rare_idx, bounds * paths.shape[1]),
                rare_word=tokens.words[word_idx.take(rare_idx)],
            )
            | pack_blocks(bounds, **extra_columns)
        )

    def unpack(
        self, blocks: pa.RecordBatch | pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the stems and paths from blocks, decoding each word to its hash."""
        id_to_hash = np.zeros(_NO_WORD + 1, np.int64)
        trunk_words = self.trunk.oldest_words[:_NO_WORD]
        id_to_hash[: len(trunk_words)] = trunk_words
        word_ids = entries(blocks, "path")
        paths = id_to_hash[word_ids]
        paths[np.flatnonzero(word_ids == _RARE_WORD)] = entries(blocks, "rare_word")
        return entries(blocks, "state"), paths.reshape(-1, self.max_depth + 1)


@dataclass(frozen=True)
class Branches:
    """The branches retained after pruning.

    ``stems`` lists the states with a retained branch, and ``factors`` holds blocks of retained contexts by shard.
    Each context is stored as ``(key, backoff, scale, size)`` and maps to the next ``size`` ``(word, score)`` entries.
    """

    router: BranchRouter
    factors: DataFrame
    stems: np.ndarray


class FactorShard:
    """In-memory lookup over one shard of ``Branches.factors``, used within a task."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        keys, self._backoffs, scales, sizes, words, scores = (
            concat_entries(batches, name) for name in _FACTOR_COLUMNS
        )
        self._find_contexts = build_index_lookup(keys)
        self._find_pairs = build_index_lookup(hash_pairs(words, np.repeat(keys, sizes)))
        self._additions = scores + np.repeat(scales, sizes)

    def scores(self, stem_keys: np.ndarray, paths: np.ndarray) -> np.ndarray:
        """Return the adjustment that each token's branch adds to the log10 probability assigned by its stem."""
        scores = np.zeros(len(paths))
        active_idx = np.arange(len(paths))
        keys = stem_keys
        for step in range(1, paths.shape[1]):
            keys = hash_pairs(keys, paths[active_idx, step])
            context_idx = self._find_contexts(keys)
            retained_idx = np.flatnonzero(context_idx >= 0)
            active_idx = active_idx[retained_idx]
            keys = keys[retained_idx]
            pair_idx = self._find_pairs(hash_pairs(paths[active_idx, 0], keys))
            seen_idx = np.flatnonzero(pair_idx >= 0)
            scores[active_idx] += self._backoffs[context_idx[retained_idx]]
            scores[active_idx[seen_idx]] += self._additions[pair_idx[seen_idx]]
        return scores


def grow_branches(docs: DataFrame, router: BranchRouter, min_count: int) -> DataFrame:
    """Build blocks of the non-trunk contexts occurring at least ``min_count`` times, for the router's wave of shards.

    Each context is stored as ``(key, parent, state, size)``, where ``state`` is its stem, and maps to the next ``size``
    ``(word, n, parent_n)`` entries. ``parent_n`` is 0 when the parent is the stem.
    """

    def route_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(router.paths(Tokens(batch["text"])))

    def count_shard_contexts(shard: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        stems, paths = router.unpack(blocks)
        token_idx = np.arange(len(stems))
        parent_keys = router.trunk.keys[stems]
        parent_counts = np.zeros(len(stems), np.int64)
        for step in range(1, router.max_depth + 1):
            prev_words = paths[token_idx, step]
            keys = hash_pairs(parent_keys, prev_words)
            context_ids, _ = factorize(keys)
            frequent = np.flatnonzero(
                (np.bincount(context_ids)[context_ids] >= min_count) & (prev_words != 0)
            )
            if not len(frequent):
                return
            token_idx = token_idx[frequent]
            keys = keys[frequent]
            parent_keys = parent_keys[frequent]
            parent_counts = parent_counts[frequent]
            words = paths[token_idx, 0]
            context_ids = context_ids[frequent]
            word_ids = factorize(words)[0]
            order = argsort_pairs(context_ids, word_ids)
            pair_offsets = _run_offsets((context_ids << 32 | word_ids)[order])
            pair_idx = order[pair_offsets[:-1]]
            counts = np.diff(pair_offsets)
            context_offsets = _run_offsets(context_ids[pair_idx])
            first_idx = pair_idx[context_offsets[:-1]]
            bounds = _block_bounds(context_offsets)
            sizes = np.diff(context_offsets)
            context_columns = pack_blocks(
                bounds,
                key=keys[first_idx],
                parent=parent_keys[first_idx],
                state=stems[token_idx[first_idx]],
                size=sizes,
            )
            word_columns = pack_blocks(
                context_offsets[bounds],
                word=words[pair_idx],
                n=counts,
                parent_n=parent_counts[pair_idx],
            )
            yield _make_shard_batch(shard, context_columns | word_columns)
            parent_keys, parent_counts[order] = keys, np.repeat(counts, counts)

    blocks_df = select_texts(docs).mapInArrow(
        route_tokens, f"shard int, {block_schema(*PATH_COLUMNS)}"
    )
    return _map_shards(blocks_df, router.n_shards, count_shard_contexts, _BRANCH_SCHEMA)


def prune_branches(
    branches_df: DataFrame,
    next_words_df: DataFrame,
    router: BranchRouter,
    totals: np.ndarray,
    settings: TreeSettings,
) -> Branches:
    """Keep the contexts that diverge from their parent, along with their suffixes.

    ``next_words_df`` and ``totals`` are the trunk's next-word counts and token totals.
    """
    discounts = settings.discounts(router.trunk.depths)

    def prune_shard(shard: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        branch_blocks = blocks.filter(pc.is_valid(blocks["word"]))
        stem_blocks = blocks.filter(pc.is_null(blocks["word"]))
        keys, stems, words, counts = (
            entries(branch_blocks, name) for name in ("key", "state", "word", "n")
        )
        context_idx = np.repeat(np.arange(len(keys)), entries(branch_blocks, "size"))
        parent_idx = lookup_indices(keys, entries(branch_blocks, "parent"))
        parent_counts = entries(branch_blocks, "parent_n").copy()
        is_branch_root = parent_idx < 0
        needs_lookup = parent_counts == 0
        count_idx = lookup_indices(
            entries(stem_blocks, "key"),
            hash_pairs(words[needs_lookup], stems[context_idx[needs_lookup]]),
        )
        parent_counts[needs_lookup] = np.append(entries(stem_blocks, "n"), 1)[count_idx]

        parent_discounts = np.where(is_branch_root, discounts[stems], settings.discount)
        sums = compute_context_sums(
            context_idx, counts, parent_counts, parent_discounts, settings
        )
        parent_totals = np.where(
            is_branch_root, totals[stems], sums["tokens"][parent_idx]
        )
        backoffs, keep_mask = compute_backoffs_and_keep_mask(
            sums, parent_totals, parent_discounts, settings
        )
        for _ in range(settings.max_depth):
            keep_mask[parent_idx[keep_mask & ~is_branch_root]] = True

        entry_mask = keep_mask[context_idx]
        sizes = entries(branch_blocks, "size")[keep_mask]
        scales = np.log10((parent_totals / sums["tokens"] / backoffs)[keep_mask])
        scores = np.log10(
            (counts[entry_mask] - settings.discount)
            / (parent_counts[entry_mask] - parent_discounts[context_idx[entry_mask]])
        )
        context_offsets = lengths_to_offsets(sizes)
        bounds = _block_bounds(context_offsets)
        is_retained_root = keep_mask & is_branch_root
        context_columns = pack_blocks(
            bounds,
            key=keys[keep_mask],
            backoff=np.log10(backoffs[keep_mask]),
            scale=scales,
            size=sizes,
        )
        root_offsets = np.searchsorted(
            np.flatnonzero(is_branch_root[keep_mask]), bounds
        )
        root_metadata = {
            "stems": stems[is_retained_root].astype(np.int64),
            "marks": keys[is_retained_root] % _BITMAP_SIZE,
        }
        root_columns = {
            name: to_list_array(values, root_offsets)
            for name, values in root_metadata.items()
        }
        yield _make_shard_batch(
            shard,
            context_columns
            | pack_blocks(context_offsets[bounds], word=words[entry_mask], score=scores)
            | root_columns,
        )

    blocks_df = branches_df.unionByName(
        _lookup_stem_counts(branches_df, next_words_df, router.n_shards),
        allowMissingColumns=True,
    )
    factors_df = staged(
        _map_shards(blocks_df, router.n_shards, prune_shard, _FACTORS_SCHEMA)
    ).rows
    stems, bit_idx = (
        factors_df.select(explode(name)).distinct().toArrow()[0].to_numpy()
        for name in ("stems", "marks")
    )
    bitmap = np.zeros(_BITMAP_SIZE, bool)
    bitmap[bit_idx] = True
    pruned_router = replace(router, marks=np.packbits(bitmap, bitorder="little"))
    return Branches(pruned_router, factors_df.select("shard", *_FACTOR_COLUMNS), stems)


def _lookup_stem_counts(
    branches_df: DataFrame, next_words_df: DataFrame, n_shards: int
) -> DataFrame:
    """Look up the (next word, stem) counts that each branch shard needs, keyed by the hash of the pair.

    Using that hash as the join key between requests and counts avoids skew from frequent words or stems.
    Every requested pair occurred at least once, so the many counts of 1 are omitted and a missing count means 1.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_shard in pc.unique(batch["shard"]):
                shard_blocks = batch.filter(pc.equal(batch["shard"], source_shard))
                pair_keys = hash_pairs(
                    entries(shard_blocks, "word"),
                    np.repeat(
                        entries(shard_blocks, "state"), entries(shard_blocks, "size")
                    ),
                )
                keys = pc.unique(
                    pair_keys[entries(shard_blocks, "parent_n") == 0]
                ).to_numpy()
                blocks = pack_by_shard(keys % n_shards, key=keys)
                yield pa.record_batch(
                    blocks | {"home": pa.repeat(source_shard, len(blocks["shard"]))}
                )

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated_idx = np.flatnonzero(entries(batch, "n") > 1)
            words, states, counts = (
                entries(batch, name)[repeated_idx] for name in ("word", "state", "n")
            )
            keys = hash_pairs(words, states)
            yield pa.record_batch(pack_by_shard(keys % n_shards, key=keys, n=counts))

    def join_counts(_shard: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        counts = blocks.filter(pc.is_null(blocks["home"]))
        requests = blocks.filter(pc.is_valid(blocks["home"]))
        keys = entries(requests, "key")
        source_shards = np.repeat(
            requests["home"].to_numpy(),
            pc.binary_length(requests["key"]).to_numpy() // keys.itemsize,
        )
        count_idx = lookup_indices(entries(counts, "key"), keys)
        matched = np.flatnonzero(count_idx >= 0)
        yield pa.record_batch(
            pack_by_shard(
                source_shards[matched],
                key=keys[matched],
                n=entries(counts, "n")[count_idx[matched]],
            )
        )

    requests_df = branches_df.drop("key", "parent", "n").mapInArrow(
        emit_requests, "shard int, key binary, home int"
    )
    counts_df = next_words_df.mapInArrow(emit_counts, _KEYED_COUNTS_SCHEMA)
    return _map_shards(
        counts_df.unionByName(requests_df, allowMissingColumns=True),
        n_shards,
        join_counts,
        _KEYED_COUNTS_SCHEMA,
    )


def _map_shards(
    blocks_df: DataFrame,
    n_shards: int,
    shard_fn: Callable[[int, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        configure_memory_reuse()
        if shard_batches := list(batches):
            yield from shard_fn(
                shard_batches[0]["shard"][0].as_py(),
                pa.Table.from_batches(shard_batches),
            )

    return blocks_df.repartitionById(n_shards, "shard").mapInArrow(
        process_partition, schema
    )


def _make_shard_batch(shard: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": np.full(len(columns["key"]), shard, np.int32)} | columns
    )


def _block_bounds(offsets: np.ndarray) -> np.ndarray:
    """Given each context's entry offset, return bounds for blocks of roughly ``_ENTRIES_PER_BLOCK`` entries."""
    return np.unique(
        np.searchsorted(
            offsets,
            np.append(np.arange(0, offsets[-1], _ENTRIES_PER_BLOCK), offsets[-1]),
        )
    )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values. All values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1) != 0)
