"""Global ranking without sorting the whole table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint


def get_top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Return the top `k` rows with a leading 1-based rank. Each task emits only its own top `k`."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def with_preceding_count(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Add the count, or the summed `weight`, of all preceding rows when sorted by `order_by`.

    Rows are range-partitioned, counted within each partition, and offset by the totals of earlier
    partitions. Range boundaries are sampled, so a checkpoint keeps them stable across both reads.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    partitioned = df.repartitionByRange(*order_by)
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    partition_totals = partitioned.groupBy("_range").agg(
        F.sum(row_weight).alias("_size")
    )
    # This global window processes only one row per shuffle partition.
    offsets = partition_totals.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias(
            "_shift"
        ),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumn(
            output_col,
            F.col("_shift") + F.sum(row_weight).over(running_window) - row_weight,
        )
        .drop("_range", "_shift")
    )
