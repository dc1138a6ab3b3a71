"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.orders import normalised_sku


def active_customers(
    order_lines: DataFrame,
    lookback_months: Sequence[int] = (1, 3, 12),
    precision: int = 15,
) -> DataFrame:
    """Estimate distinct customers over each trailing window, for every month with orders.

    Builds one HyperLogLog sketch per month (about 0.6% error at the default precision) and merges
    the sketches for longer windows.
    """
    monthly_sketches = (
        order_lines.dropna(subset=["cust_num", "order_date"])
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("cust_num", precision).alias("sketch"),
        )
    )
    month_offset = F.col("age")
    sketch = F.col("sketch")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(month_offset < lookback, sketch))
        ).alias(f"customers_{lookback}m")
        for lookback in lookback_months
    ]
    return (
        monthly_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(lookback_months) - 1)))
        )
        .groupBy(F.add_months("month", month_offset).alias("month_start"))
        .agg(
            F.sum(F.when(month_offset == 0, F.col("lines"))).alias("line_count"),
            *estimates,
        )
        .filter(F.col("line_count").isNotNull())
    )


def estimate_order_value_percentiles(
    order_lines: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate order value percentiles by order start month, with rank error <= 1 / `accuracy`."""
    orders = (
        order_lines.filter(F.col("order_num").isNotNull())
        .groupBy("order_num")
        .agg(money_sum("order_total").alias("value"), F.min("order_date").alias("day"))
        .dropna()
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return orders.groupBy(month_start("day").alias("month_start")).agg(
        F.count("*").alias("order_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_best_sellers(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find SKUs on at least `min_share` of a year's order lines, using a frequent-items sketch.

    Count error is at most `min_share` / 10 of the year's lines. Every SKU at or above `min_share`
    is returned, and none below 0.8 * `min_share`.
    """
    tolerance = min_share / 10
    # The sketch's error is at most 3.5 / (sketch size), as a fraction of the line count.
    max_items_tracked = math.ceil(3.5 / tolerance)
    num_candidates = math.ceil(1 / (min_share - 2 * tolerance))
    top_skus = F.expr(f"approx_top_k(prod_sku, {num_candidates}, {max_items_tracked})")
    return (
        order_lines.dropna(subset=["prod_sku", "order_date"])
        .select(F.year("order_date").alias("order_year"), normalised_sku())
        .groupBy("order_year")
        .agg(F.count("*").alias("year_lines"), top_skus.alias("leaders"))
        .select("*", F.inline("leaders").alias("prod_sku", "estimated_lines"))
        .filter(
            F.col("estimated_lines") >= F.col("year_lines") * (min_share - tolerance)
        )
        .select("order_year", "prod_sku", "year_lines", "estimated_lines")
    )
