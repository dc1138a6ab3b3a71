"""Bloom filter joins that reduce shuffling when most rows have no match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import (
    BROADCAST_ROWS_SETTING,
    MAX_BROADCAST_ROWS,
    MaterializedLookup,
    spill,
)

_KEYS_PER_SLOT = 4
_BITS_PER_KEY = 4


class BloomFilteredTable:
    """A materialized lookup table of any size, for joins on `key` where few input rows match.

    A table with a small row count is broadcast. For a larger one, only a Bloom filter is broadcast:
    each key sets a few bits in one of a bounded number of slots, and an input row is shuffled only
    if its key's bits are set. The join still compares the actual keys, so false positives never
    affect the result.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._stored = MaterializedLookup(rows)
        self._key = key
        self.rows = self._stored.rows
        if not self._stored.is_small:
            broadcast_limit = int(
                rows.sparkSession.conf.get(
                    BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS)
                )
            )
            target_slots = self._stored.count // _KEYS_PER_SLOT
            self._slots = max(min(target_slots, broadcast_limit, MAX_BROADCAST_ROWS), 1)
            slot_groups = self._with_bits(self.rows).groupBy("_slot")
            self._sieve = F.broadcast(
                spill(slot_groups.agg(F.bit_or("_bits").alias("_set")))
            )

    def inner_join_to(self, rows: DataFrame) -> DataFrame:
        if not self._stored.is_small:
            rows, _ = self._sift(rows)
        return rows.join(self._stored.for_join, self._key)

    def left_join_to(self, rows: DataFrame) -> DataFrame:
        """Left join `rows` to this table. Scans `rows` twice unless the table is broadcast."""
        if self._stored.is_small:
            return rows.join(self._stored.for_join, self._key, "left")
        candidates, unmatched = self._sift(rows)
        joined = candidates.join(self.rows, self._key, "left")
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def _sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches using the Bloom filter."""
        probed = self._with_bits(rows).join(self._sieve, "_slot", "left")
        bitmask = F.col("_bits")
        might_match = F.col("_set").bitwiseAND(bitmask).eqNullSafe(bitmask)
        return probed.filter(might_match).select(rows.columns), probed.filter(
            ~might_match
        ).select(rows.columns)

    def _with_bits(self, rows: DataFrame) -> DataFrame:
        """Add each key's Bloom filter slot (`_slot`) and its 64-bit mask in that slot (`_bits`)."""
        one = F.lit(1).cast("long")
        bitmask = F.lit(0).cast("long")
        for i in range(_BITS_PER_KEY):
            bit_position = F.pmod(F.shiftright("_hash", 58 - 6 * i), 64).cast("int")
            bitmask = bitmask.bitwiseOR(F.call_function("shiftleft", one, bit_position))
        hashed = rows.withColumn("_hash", F.xxhash64(self._key))
        return hashed.withColumns(
            {"_slot": F.pmod("_hash", self._slots), "_bits": bitmask}
        )
