"""Encode text as token ids with a pretrained tokenizer from the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer encodes words independently and ignores case and whitespace, each
worker encodes a distinct word once, stores its ids in a bounded cache, and assembles documents from the cached ids.
The result is identical to encoding the full text, which is the fallback for all other tokenizers. Special tokens that
appear literally in the text map to their own ids, matching the library's default.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dwellrank.llm.arrays import (
    to_list_array,
    flatten_with_offsets,
    lengths_to_offsets,
    taken,
)
from dwellrank.llm.words import Words, slice_batches

_PROBE_TEXT = " It's  A Test,\tof 1 23 WORDS...\r\n\n( Grüße)\x0b'\x0cs "
_CLOSING_MARKS = '!"#$%&)*,.:;?]'
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encodes documents and appends ``end_id`` to each. Only the driver needs the tokenizer file."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        remembered_words: int = 1_000_000,
    ) -> None:
        # Workers reuse broadcast values across tasks, so the word cache stored here is reused too.
        self._worker_state = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._end_id = end_id
        self._remembered_words = remembered_words

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and document offsets for ``(doc_id, text)`` batches. Runs inside a task."""
        state = self._worker_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(
                Tokenizer.from_str(state["definition"]), self._remembered_words
            )
        for batch in slice_batches(batches):
            ids, offsets = state["encoder"].encode(batch["text"])
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], self._end_id
            ), offsets + np.arange(len(offsets))


def compute_checksums(id_lists: pa.Array) -> pa.Array:
    """Return the unsigned CRC-32 of each id list, serialized as little-endian 32-bit integers."""
    ids, offsets = flatten_with_offsets(id_lists)
    raw = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(raw[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, capacity: int) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._is_word_wise = bool(suffix) and self._by_word(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._by_word(texts)
            if self._is_word_wise
            else flatten_with_offsets(self._one_by_one(texts.to_pylist()))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        segments = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        cache_rows = self._recall(segments.dictionary)[segments.indices.to_numpy()]
        ids, offsets = flatten_with_offsets(self._known_ids.take(cache_rows))
        ids, offsets = taken(ids, offsets[::2], words.codes)
        return ids, offsets[words.offsets]

    def _recall(self, segments: pa.Array) -> np.ndarray:
        """Return the cache row of each distinct segment, encoding and caching any misses.

        When the cache is full, eviction keeps the older half, which holds the frequent segments.
        """
        if len(self._known) > self._capacity:
            self._known, self._known_ids = (
                self._known[: self._capacity // 2],
                self._known_ids[: self._capacity // 2],
            )
        matches = pc.index_in(self._known, segments)
        cache_rows = np.full(len(segments), -1)
        cache_rows[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())

        misses = np.flatnonzero(cache_rows < 0)
        is_alpha = np.asarray(pc.utf8_is_alpha(segments.take(misses)))
        alpha = segments.take(misses[is_alpha])
        non_alpha = segments.take(misses[~is_alpha])
        cache_rows[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self._known
        ) + np.arange(len(misses))
        new_ids = [
            self._together(np.asarray(alpha).tolist()),
            self._one_by_one(np.asarray(non_alpha).tolist()),
        ]
        self._known = pa.concat_arrays([self._known, alpha, non_alpha])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return cache_rows

    def _together(self, words: list[str]) -> pa.Array:
        """Encode words in batches and split the ids at end-of-word tokens.

        Falls back to one call per word unless each word has exactly one such token.
        """
        lines = (
            " ".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = flatten_with_offsets(self._one_by_one(lines))
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._one_by_one(words)
        )

    def _one_by_one(self, texts: Iterable[str]) -> pa.Array:
        return pa.array([self._ids(text) for text in texts], pa.list_(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a lowercased stem and trailing punctuation, so "Word," and "word" share a cache entry.

    Words with a non-alphabetic stem are left unchanged and get an empty second segment.
    """
    stems = pc.ascii_rtrim(words, _CLOSING_MARKS)
    is_alpha = pc.utf8_is_alpha(stems)
    words = pc.if_else(is_alpha, pc.ascii_lower(words), words)
    lengths = pc.binary_length(words).to_numpy()
    stem_lengths = np.where(is_alpha, pc.binary_length(stems), lengths)
    offsets = lengths_to_offsets(
        np.column_stack([stem_lengths, lengths - stem_lengths]).ravel()
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )
