"""Key lookups that minimize how much of the stored table is shuffled.

Rows are stored with a key hash, in small row groups that each have a Bloom filter on that hash. For a small batch, the
hashes are pushed down to the scan, which skips non-matching row groups. For a larger batch, they are aggregated into a
bounded-size Bloom filter that is broadcast to prefilter the scan. A batch that would saturate this filter falls back
to a shuffle, so driver memory stays bounded regardless of batch size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr, xxhash64

from dwellrank.operators.skew import lookup_join
from dwellrank.sources.scratch import ScratchTable

KEY_HASH = "_key_hash"
ROW_GROUP_ROWS = 16_384
WRITER_OPTIONS = {
    "parquet.block.row.count.limit": ROW_GROUP_ROWS,
    f"parquet.bloom.filter.enabled#{KEY_HASH}": True,
    f"parquet.bloom.filter.expected.ndv#{KEY_HASH}": ROW_GROUP_ROWS,
    f"parquet.bloom.filter.fpp#{KEY_HASH}": 1e-4,
}

# These thresholds select the lookup strategy and do not affect the result.
_MAX_PUSHED_HASHES = 5_000
_MAX_BROADCAST_HASHES = 250_000
_MAX_KEYS_PER_WORD = 16

# Mask of the four bits that a key sets in its 64-bit word of the broadcast Bloom filter.
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright({KEY_HASH}, {shift}) & 63))"
    for shift in (40, 46, 52, 58)
)


def with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(KEY_HASH, xxhash64(*keys))


class KeyProbe:
    """A materialized batch whose ``keys`` are looked up in stored tables. Key matching is null-safe.

    Set ``stored`` if the batch is already backed by files, to reread them instead of materializing a copy.
    """

    def __init__(
        self, batch_df: DataFrame, keys: Sequence[str], *, stored: bool = False
    ) -> None:
        self.rows = batch_df
        self._keys = list(keys)
        self._key_count = approx_count_distinct(xxhash64(*keys))
        if not stored:
            scratch_table = ScratchTable(batch_df, n_keys=self._key_count)
            self.rows = scratch_table.rows
            self.n_keys = scratch_table.measures["n_keys"]

    @cached_property
    def n_keys(self) -> int:
        """The approximate number of distinct keys in the batch."""
        return self.rows.agg(self._key_count).first()[0]

    def find_in(self, table: DataFrame) -> DataFrame:
        """Semi-join ``table`` to the batch's keys. ``table`` must have a ``KEY_HASH`` computed from the same keys."""
        return lookup_join(
            self.narrow(table),
            self.rows.select(self._keys),
            self._keys,
            "left_semi",
            match_nulls=True,
        )

    def narrow(self, table: DataFrame) -> DataFrame:
        """Prefilter ``table`` to a superset of ``find_in``. The caller must still compare the keys."""
        if table.isLocal() or self.n_keys > _MAX_BROADCAST_HASHES * _MAX_KEYS_PER_WORD:
            return table
        hashes = with_key_hash(self.rows, self._keys).select(KEY_HASH)
        if self.n_keys <= _MAX_PUSHED_HASHES:
            hash_literals = ", ".join(
                f"{value}L" for (value,) in hashes.distinct().collect()
            )
            return table.filter(
                f"{KEY_HASH} IN ({hash_literals})" if hash_literals else "false"
            )
        word_index = f"pmod({KEY_HASH}, {_MAX_BROADCAST_HASHES})"
        bloom_df = hashes.groupBy(expr(word_index).alias("_word")).agg(
            expr(f"bit_or({_KEY_BITS}) AS _bits")
        )
        return table.join(
            broadcast(bloom_df),
            expr(f"{word_index} = _word AND (_bits | {_KEY_BITS}) = _bits"),
            "left_semi",
        )
