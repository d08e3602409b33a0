"""Pack many small entries into a few rows to reduce shuffle overhead.

Shuffling one row per token would cost several times the corpus size. Instead, a task emits one *block* per shard: a
row whose binary columns hold all of its entries for that shard as raw arrays, which the JVM only has to copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellrank.llm.arrays import lengths_to_offsets

# NumPy dtype of the entries in each block column.
_TYPES = {
    "word": "<i8",
    "state": "<i4",
    "n": "<i8",
    "parent_n": "<i8",
    "row": "<i2",
    "n_known": "<i4",
    "base_score": "<f8",
    "score": "<f8",
    "backoff": "<f8",
    "scale": "<f8",
    "key": "<i8",
    "parent": "<i8",
    "size": "<i4",
    "path": "<u2",
    "rare_word": "<i8",
}


def block_schema(*column_names: str) -> str:
    return ", ".join(f"{name} binary" for name in column_names)


def pack_blocks(bounds: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack arrays into binary columns, with one block per pair of consecutive bounds. Entries may be matrix rows."""
    packed = {}
    for name, values in columns.items():
        values = np.ascontiguousarray(values, _TYPES[name])
        offsets = pa.array(
            bounds * values.itemsize * math.prod(values.shape[1:]), pa.int32()
        ).buffers()[1]
        packed[name] = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
        )
    return packed


def argsort_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the indices that stably sort entries by shard, the resulting block bounds, and each block's shard ID."""
    shards = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    sizes = np.bincount(shards)
    return (
        np.argsort(shards, kind="stable"),
        lengths_to_offsets(sizes[sizes > 0]),
        pa.array(np.flatnonzero(sizes), pa.int32()),
    )


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack the columns into one block per non-empty ``shard``, preserving entry order within each block."""
    order, bounds, shard_ids = argsort_by_shard(shards)
    return {"shard": shard_ids} | pack_blocks(
        bounds, **{name: values.take(order, 0) for name, values in columns.items()}
    )


def entries(blocks: pa.RecordBatch | pa.Table, column_name: str) -> np.ndarray:
    """Unpack a block column into a flat array of entries, in block order."""
    return np.frombuffer(b"".join(np.asarray(blocks[column_name])), _TYPES[column_name])


def concat_entries(batches: Iterable[pa.RecordBatch], column_name: str) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0, _TYPES[column_name]),
            *(entries(batch, column_name) for batch in batches),
        ]
    )


def get_entry_offsets(blocks: pa.RecordBatch, column_name: str) -> np.ndarray:
    return (
        lengths_to_offsets(pc.binary_length(blocks[column_name]).to_numpy())
        // np.dtype(_TYPES[column_name]).itemsize
    )
