from collections import defaultdict

from pyspark.sql import functions as F

from tallyhouse.operators.hot_keys import SkewJoinTable, with_exclusive_prefix_sum
from tallyhouse.session import configured
from tests.support import NO_BROADCAST_CONF

NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_prefix_sums_are_exact_and_avoid_partition_skew(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, NULL, id % 5) AS kind",
        "xxhash64(id) AS key",
        "id % 7 AS weight",
    )
    with configured(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        prefix_sums = with_exclusive_prefix_sum(
            df, ["kind"], "key", F.col("weight"), "before"
        )
        assert largest_partition_fraction(prefix_sums.filter("before >= 0")) < 0.15
        running_totals = defaultdict(int)
        for row in sorted(prefix_sums.collect(), key=lambda row: row.key):
            assert row.before == running_totals[row.kind]
            running_totals[row.kind] += row.weight


def test_skew_join_distributes_hot_key_without_aqe(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id % 1000) AS key")
    with configured(spark, NO_BROADCAST_CONF | NO_AQE_CONF):
        key_counts = SkewJoinTable(
            df.filter("key < 900").groupBy("key").count(), "key", load="count"
        )
        joined = key_counts.join_to(df, "id", "left")
        assert largest_partition_fraction(joined) < 0.15
        row_counts_by_frequency = dict(
            joined.groupBy("count").agg(F.count("id")).collect()
        )
    assert row_counts_by_frequency == {15_000: 15_000, 30: 13_500, None: 1500}
