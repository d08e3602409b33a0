"""Split batches of text into words inside a task, without allocating a Python object per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from dwellrank.llm.arrays import (
    hash_pairs,
    lengths_to_offsets,
    offsets_to_row_indices,
    offsets_to_positions,
)

# A slice's intermediate arrays use roughly 20 times as much memory as its text.
SLICE_BYTES = 4_000_000
SLICE_ROWS = 30_000

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes[offsets[i]:offsets[i + 1]]`` are the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        fields = pc.ascii_split_whitespace(texts)
        words = fields.flatten()
        offsets = fields.offsets.to_numpy().astype(np.int64)
        is_word = pc.binary_length(words).to_numpy() > 0
        if not is_word.all():
            words = words.filter(is_word)
            offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word that ``Words.split`` would produce, along with the per-text offsets.

    Hashing every occurrence in 8-byte chunks is much cheaper than building a vocabulary first.
    """
    padded = pc.binary_join_element_wise(
        pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)
    )
    byte_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    raw = b"".join([(padded.buffers()[2] or b"")[: byte_offsets[-1]], b" " * 8])
    byte_values = np.frombuffer(raw, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    int64_windows = np.ndarray(len(raw) - 7, "<i8", raw, strides=[1])

    def read_chunks(positions: np.ndarray, bytes_remaining: np.ndarray) -> np.ndarray:
        return int64_windows[positions] & _BYTE_PREFIX_MASKS.take(
            bytes_remaining, mode="clip"
        )

    hashes = hash_pairs(read_chunks(starts, lengths), lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_offsets = lengths_to_offsets((lengths[long_words] - 1) // 8)
    word_idx = long_words[offsets_to_row_indices(tail_offsets)]
    consumed = 8 * offsets_to_positions(tail_offsets) + 8
    chunk_hashes = hash_pairs(
        read_chunks(starts[word_idx] + consumed, lengths[word_idx] - consumed),
        hashes[word_idx] + consumed,
    )
    hashes[long_words] = np.add.reduceat(chunk_hashes, tail_offsets[:-1])
    return hashes, np.searchsorted(starts, byte_offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw)).view(
        np.int64
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into evenly sized slices to bound memory use. Texts are never split."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES // SLICE_ROWS + 1
        )
        offsets = lengths_to_offsets(sizes)
        target_offsets = np.linspace(0, offsets[-1], offsets[-1] // SLICE_BYTES + 2)
        for start, end in pairwise(np.unique(np.searchsorted(offsets, target_offsets))):
            yield batch.slice(start, end - start)


def map_text(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time. Nulls are passed as empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
        )

    return arrow_udf(apply_to_slices, result_type)(coalesce(text, lit("")))
