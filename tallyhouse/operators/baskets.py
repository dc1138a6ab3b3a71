"""Market basket analysis. A basket is the set of SKUs bought in one order."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators.orders import normalised_sku
from tallyhouse.sources.scratch import (
    MaterializedLookup,
    checkpoint,
    materialize_lookup,
    spill,
)

# Approximate limit on the SKUs paired within one row. Larger orders use prefix filtering.
BLOCK_SIZE = 256


def select_basket_lines(lines: DataFrame) -> DataFrame:
    """Select order_num and SKU from lines with a positive quantity. SKUs may repeat in an order."""
    purchased_lines = lines.filter(F.col("quantity") > 0).dropna(
        subset=["order_num", "prod_sku"]
    )
    return purchased_lines.select("order_num", normalised_sku())


def compute_pair_affinity(
    lines: DataFrame, min_orders: int = 2, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute confidence and lift for every SKU pair found in at least `min_orders` baskets.

    Counts are exact for any basket size, without generating the pairs of a single huge order: see
    `_count_pairs_with_prefix_filter`. Each SKU is also paired with itself to count its baskets.
    """
    if min_orders < 2:
        raise ValueError("a pair must share at least two orders")
    basket_lines = select_basket_lines(lines)
    basket_sizes = basket_lines.groupBy("order_num").agg(F.count("*").alias("size"))
    basket_count, max_size = basket_sizes.agg(
        F.count("*"), F.zeroifnull(F.max("size"))
    ).first()
    if max_size <= block_size:
        pair_counts = _count_pairs(_explode_pairs(_build_baskets(basket_lines)))
    else:
        large_orders = materialize_lookup(
            basket_sizes.filter(F.col("size") > block_size)
        )
        pair_counts = _count_pairs_with_prefix_filter(
            basket_lines, large_orders, block_size
        )

    pair_counts = spill(pair_counts.filter(F.col("orders_both") >= min_orders))
    is_self_pair = F.col("sku_a") == F.col("sku_b")
    sku_counts = materialize_lookup(pair_counts.filter(is_self_pair).drop("sku_b"))
    count_product = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pair_counts.filter(~is_self_pair)
        .join(sku_counts.toDF("sku_a", "orders_a"), "sku_a")
        .join(sku_counts.toDF("sku_b", "orders_b"), "sku_b")
        .select(
            "sku_a",
            "sku_b",
            "orders_both",
            "orders_a",
            "orders_b",
            safe_divide("orders_both", "orders_a").alias("confidence"),
            safe_divide(
                F.col("orders_both") * float(basket_count), count_product
            ).alias("lift"),
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find sets of two or more SKUs in `min_orders`+ baskets with support >= 1 / `support_divisor`.

    Itemsets grow by one SKU per pass, and only by SKUs that were frequent after the same prefix.
    Infrequent SKUs are pruned before baskets are built, which bounds basket size at
    `support_divisor` times the mean lines per order. Spark's FP-growth is not used because one
    long basket overflows its stack.
    """
    basket_lines = select_basket_lines(lines)
    basket_count = basket_lines.agg(F.count_distinct("order_num")).first()[0]
    min_count = max(min_orders, math.ceil(basket_count / support_divisor))

    frequent_skus = (
        basket_lines.groupBy("prod_sku").count().filter(F.col("count") >= min_count)
    )
    baskets = _build_baskets(
        basket_lines.join(materialize_lookup(frequent_skus), "prod_sku", "left_semi")
    )
    # Each row represents order_count baskets with the prefix `bundle` and exactly the suffix `skus`.
    projected = baskets.withColumns(
        {"bundle": F.array().cast("array<string>"), "order_count": F.lit(1)}
    )
    order_count = F.sum("order_count").alias("order_count")

    levels = []
    while True:
        grouped = (
            projected.filter(F.size("skus") > 1)
            .groupBy("bundle", "skus")
            .agg(order_count)
        )
        extended = _extend_itemsets(checkpoint(grouped))
        candidates = extended.withColumn("next_sku", F.explode("skus")).groupBy(
            "bundle", "next_sku"
        )
        levels.append(
            checkpoint(
                candidates.agg(order_count).filter(F.col("order_count") >= min_count)
            )
        )

        extensions = (
            levels[-1]
            .groupBy("bundle")
            .agg(F.collect_list("next_sku").alias("options"))
        )
        extendable = MaterializedLookup(extensions.filter(F.size("options") > 1))
        if not extendable.count:
            break
        candidate_skus = F.sort_array(F.array_intersect("skus", "options"))
        projected = extended.join(extendable.for_join, "bundle").withColumn(
            "skus", candidate_skus
        )

    itemset = F.array_append("bundle", F.col("next_sku"))
    return reduce(DataFrame.unionByName, levels).select(
        F.array_join(itemset, "|").alias("skus"),
        F.size(itemset).alias("bundle_size"),
        "order_count",
        safe_divide("order_count", F.lit(basket_count)).alias("support"),
    )


def _build_baskets(items: DataFrame, *group_cols: str) -> DataFrame:
    """Collect the sorted, distinct SKUs per order. The caller must bound the basket size."""
    skus = F.sort_array(F.collect_set("prod_sku"))
    return items.groupBy("order_num", *group_cols).agg(skus.alias("skus"))


def _slice_skus_from(start_index: Column) -> Column:
    """Slice `skus` from a zero-based index to the end."""
    return F.slice("skus", start_index + 1, F.size("skus"))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Append each of `skus` to `bundle` in turn, keeping the SKUs after it as candidates."""
    exploded = itemsets.select("*", F.posexplode("skus").alias("place", "picked"))
    return exploded.filter(F.col("place") < F.size("skus") - 1).select(
        F.array_append("bundle", F.col("picked")).alias("bundle"),
        _slice_skus_from(F.col("place") + 1).alias("skus"),
        "order_count",
    )


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select("skus", F.posexplode("skus").alias("place", "sku_a"))
    return exploded.select(
        "sku_a", F.explode(_slice_skus_from(F.col("place"))).alias("sku_b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_both"))


def _count_pairs_with_prefix_filter(
    basket_lines: DataFrame, large_orders: DataFrame, block_size: int
) -> DataFrame:
    """Compute exact counts for pairs in two or more baskets, given `large_orders` and their sizes.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007). Each SKU is excluded from the largest of
    its large baskets, so the largest basket overall generates no pairs. A pair then misses at most
    one basket: the smaller of the two that its SKUs are excluded from. Another basket still
    generates the pair, and one lookup corrects its count.
    """
    small_baskets = _build_baskets(
        basket_lines.join(large_orders, "order_num", "left_anti")
    )
    large_items = spill(basket_lines.join(large_orders, "order_num").distinct())
    basket_key = F.struct("size", "order_num")
    exclusions = materialize_lookup(
        large_items.groupBy("prod_sku").agg(F.max(basket_key).alias("sat_out"))
    )
    prefix_items = large_items.join(exclusions, "prod_sku").filter(
        basket_key != F.col("sat_out")
    )
    pair_counts = _count_pairs(
        _explode_pairs(small_baskets).union(
            _explode_pairs_by_block(prefix_items, block_size)
        )
    )

    is_a_basket_smaller = F.col("out_a") < F.col("out_b")
    missed_basket = F.when(is_a_basket_smaller, F.col("out_a")).when(
        ~is_a_basket_smaller, F.col("out_b")
    )
    other_sku = F.when(is_a_basket_smaller, F.col("sku_b")).otherwise(F.col("sku_a"))
    return (
        pair_counts.join(exclusions.toDF("sku_a", "out_a"), "sku_a", "left")
        .join(exclusions.toDF("sku_b", "out_b"), "sku_b", "left")
        .withColumns({"order_num": missed_basket.order_num, "prod_sku": other_sku})
        .join(large_items, ["order_num", "prod_sku"], "left")
        .withColumn(
            "orders_both", F.col("orders_both") + F.isnotnull("size").cast("long")
        )
        .select("sku_a", "sku_b", "orders_both")
    )


def _explode_pairs_by_block(items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs for large baskets, split into SKU blocks so no task gets a whole basket."""
    block_counts = items.groupBy("order_num").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    items_with_block = items.join(
        materialize_lookup(block_counts), "order_num"
    ).withColumn("block", F.pmod(F.xxhash64("prod_sku"), "blocks"))
    blocks = checkpoint(_build_baskets(items_with_block, "block"))
    replicated_blocks = blocks.filter(F.col("block") > 0).select(
        "order_num",
        F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block"),
        F.col("skus").alias("visitors"),
    )
    cross_block_pairs = (
        replicated_blocks.join(blocks, ["order_num", "block"])
        .select(F.explode("skus").alias("host"), "visitors")
        .select("host", F.explode("visitors").alias("visitor"))
        .select(F.least("host", "visitor"), F.greatest("host", "visitor"))
    )
    return _explode_pairs(blocks).union(cross_block_pairs)
