"""Skew-resistant prefix sums and joins for data where one key holds a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import MaterializedLookup

_RANGES_PER_PARTITION = 8
_HOT_KEYS_PER_PARTITION = 4


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_exclusive_prefix_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    key: str,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `weight` over preceding rows per `group_cols`, in `key` order.

    `key` must be a 64-bit hash. Its leading bits split every group, however large, into equal-sized
    ranges without sampling, so a retried task sees the same ranges. Each range is sorted and summed
    independently, then offset by the totals of the preceding ranges, which are summed recursively.
    Null is treated as a regular group, and rows with equal keys are ordered arbitrarily. `rows` is
    read more than once.
    """
    range_bits = (_RANGES_PER_PARTITION * get_shuffle_partitions(rows)).bit_length()
    keyed = rows.withColumns(
        {
            "_group": F.struct(F.lit(0), *group_cols),
            "_key": F.col(key),
            "_weight": weight,
        }
    )
    summed = _prefix_sum_by_range(keyed, [64 - range_bits, range_bits // 2])
    return summed.drop("_group", "_key", "_weight").withColumnRenamed(
        "_before", output_col
    )


def _prefix_sum_by_range(rows: DataFrame, bit_shifts: Sequence[int]) -> DataFrame:
    """Add the exclusive prefix sum `_before`. `bit_shifts` gives the key's right shift per level."""

    def exclusive_sum_over(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("_key")
        running_total = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - F.col("_weight")

    if not bit_shifts:
        return rows.withColumn("_before", exclusive_sum_over("_group"))
    with_range = rows.withColumn("_range", F.shiftright("_key", bit_shifts[0]))
    totals = (
        with_range.groupBy("_group", "_range")
        .sum("_weight")
        .toDF("_group", "_key", "_weight")
    )
    offsets = _prefix_sum_by_range(totals, bit_shifts[1:]).select(
        "_group", "_key", "_before"
    )
    return (
        with_range.join(
            offsets.toDF("_group", "_range", "_shift"), ["_group", "_range"]
        )
        .withColumn("_before", F.col("_shift") + exclusive_sum_over("_group", "_range"))
        .drop("_range", "_shift")
    )


class SkewJoinTable:
    """A materialized table with one or a few rows per key, for joining to data with hot keys.

    The `load` column holds each key's row count on the other side of the join. The table is
    broadcast if its measured size is small. Otherwise both sides are shuffled, the hottest keys
    are salted across many partitions, and their rows in this table are replicated for each salt.
    Salting a few keys per partition is enough: any other key is smaller than an average partition.
    """

    def __init__(self, rows: DataFrame, key: str, load: str, rows_per_salt: int = 100):
        self._stored = MaterializedLookup(rows)
        self._key = key
        self._load = load
        self._rows_per_salt = rows_per_salt
        self.rows, self.count = self._stored.rows, self._stored.count

    def join_to(
        self, rows: DataFrame, salt_by: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join `rows` to this table. `salt_by` must vary within a key."""
        key, load = self._key, self._load
        if self._stored.is_small:
            return rows.join(self._stored.for_join, key, how)

        num_partitions = get_shuffle_partitions(rows)
        hot_salt_count = F.least(
            F.ceil(F.col(load) / self._rows_per_salt), F.lit(4 * num_partitions)
        )
        candidate_keys = (
            self.rows.filter(F.col(load) > self._rows_per_salt)
            .select(key, load)
            .distinct()
        )
        hot_keys = candidate_keys.orderBy(F.desc(load), key).limit(
            _HOT_KEYS_PER_PARTITION * num_partitions
        )
        salt_lookup = F.broadcast(hot_keys.select(key, hot_salt_count.alias("_salts")))

        salt_count = F.coalesce("_salts", F.lit(1))
        left = rows.join(salt_lookup, key, "left").withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), salt_count)
        )
        right = self.rows.join(salt_lookup, key, "left")
        right = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return (
            left.drop("_salts")
            .join(right.drop("_salts"), [key, "_salt"], how)
            .drop("_salt")
        )
