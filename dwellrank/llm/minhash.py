"""Shingle sets and MinHash sketches for tensored LSH banding.

Classic banding needs independent minhashes for each hash table. Tensored banding (Andoni and Indyk, 2006) computes a
small collection of *half keys*, each of a few minhashes, and uses every pair of them as the key of one table. With m
half keys there are m(m - 1)/2 tables, so hashing cost grows only with the square root of the table count. Two sets
collide in some table if and only if they agree on two or more half keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from dwellrank.llm.arrays import (
    to_list_array,
    hash_pairs,
    lengths_to_offsets,
    offsets_to_positions,
)
from dwellrank.llm.words import Words, hash_strings, map_text


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if the Jaccard similarity of their shingle sets is at least ``percent``.

    ``miss_rate`` bounds the LSH false negative rate for a pair exactly at that threshold. The rate is lower for more
    similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes_per_half: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.hashes_per_half, self.miss_rate) <= 0
        ):
            raise ValueError(
                "percent must lie in 1..100 and the other settings must be positive"
            )

    @property
    def n_halves(self) -> int:
        """The fewest half keys for a pair at the threshold to share two with probability at least ``1 - miss_rate``."""
        p_match = (self.percent / 100) ** self.hashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1)
            <= self.miss_rate
        )

    def shingles(self) -> Column:
        """Return the distinct shingles of ``text`` as sorted 64-bit hashes."""
        return map_text(
            lambda texts: to_list_array(*self.sets_of(texts)), "array<long>"
        )

    def sketch(self) -> Column:
        """Return a struct of the shingle set's ``size``, its 128-bit ``digest`` and its half keys (``halves``)."""
        return map_text(self._sketches, "size long, digest binary, halves array<long>")

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets. Runs inside a task."""
        words = Words.split(pc.ascii_lower(texts))
        hashes = hash_strings(words.vocabulary)[words.codes]
        lengths = np.diff(words.offsets)
        # Zero-pad each text so that one shorter than a shingle yields a single shingle and no shingle spans two texts.
        padding = self.shingle_words - 1
        padded = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        rolling_hashes = padded
        for step in range(1, self.shingle_words):
            rolling_hashes = hash_pairs(rolling_hashes[:-1], padded[step:])
        counts = np.maximum(lengths - padding, lengths > 0)
        offsets = lengths_to_offsets(counts)
        shingles = rolling_hashes[
            np.repeat(lengths_to_offsets(lengths + padding)[:-1], counts)
            + offsets_to_positions(offsets)
        ]
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
        duplicate_indices = duplicate_indices[
            offsets[np.searchsorted(offsets, duplicate_indices)] != duplicate_indices
        ]
        return np.delete(shingles, duplicate_indices), offsets - np.searchsorted(
            duplicate_indices, offsets
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.sets_of(texts)
        sizes, n_halves = np.diff(offsets), self.n_halves
        starts = offsets[:-1][sizes > 0]
        shingles_u32 = shingles.astype(np.uint32)
        # Shingle hashes are already pseudorandom, so an odd multiplier is enough to produce a new permutation.
        multipliers = (
            hash_pairs(np.arange(n_halves * self.hashes_per_half), 1).astype(np.uint32)
            | 1
        )
        half_keys = np.zeros((len(texts), n_halves), np.int64)
        permuted = np.empty_like(shingles_u32)
        for half_index, half_multipliers in enumerate(
            multipliers.reshape(n_halves, -1)
        ):
            keys = np.full(len(starts), half_index)
            for multiplier in half_multipliers:
                keys = hash_pairs(
                    keys,
                    np.minimum.reduceat(
                        np.multiply(shingles_u32, multiplier, out=permuted), starts
                    ),
                )
            half_keys[sizes > 0, half_index] = keys
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        fields = [
            sizes,
            pa.array(digests, pa.binary()),
            to_list_array(half_keys.ravel(), np.arange(len(texts) + 1) * n_halves),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "halves"])
