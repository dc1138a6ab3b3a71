"""Tests comparing pair affinity and frequent itemsets against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import find_frequent_itemsets, compute_pair_affinity
from tests.support import assert_same_rows, make_table_from_tuples, shown

COLUMNS = "order_num prod_sku quantity"
NON_PURCHASE_ROWS = [
    (None, "S00", 1),
    (0, None, 1),
    (0, "BACK", -1),
    (0, "NONE", 0),
    (-1, "X", None),
]


def random_baskets(seed: int, sizes: list[int], skus: int) -> list[list[str]]:
    rng = random.Random(seed)
    sku_names = ["", "É", *(f"S{i:02d}" for i in range(skus))]
    return [sorted(rng.sample(sku_names, size)) for size in sizes]


def make_order_lines(spark, baskets):
    rows = [
        (order_num, sku, 1)
        for order_num, basket in enumerate(baskets)
        for sku in basket
    ]
    unnormalized_duplicates = [
        (order_num, sku.lower() + " ", 2) for order_num, sku, _ in rows[::5]
    ]
    return make_table_from_tuples(
        spark,
        "order_details",
        COLUMNS,
        *rows,
        *unnormalized_duplicates,
        *NON_PURCHASE_ROWS,
    )


def make_skewed_order_lines(spark, skus: int, copies: int):
    """Build order -1 with every SKU, plus `copies` two-item orders for each disjoint SKU pair."""
    large_order = spark.range(skus).selectExpr("-1L", "string(id)", "1")
    small_orders = spark.range(skus * copies).selectExpr(
        "id DIV 2", f"string(id % {skus})", "1"
    )
    return large_order.union(small_orders).toDF(*COLUMNS.split())


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_pair_counts_are_exact_for_any_block_size(spark, block_size):
    baskets = random_baskets(1, [1, 2, 3, 4] * 12 + [9, 14, 14, 25, 40], skus=45)
    sku_counts = Counter(sku for basket in baskets for sku in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    num_orders = len(baskets)
    expected = [
        (
            a,
            b,
            n,
            sku_counts[a],
            sku_counts[b],
            n / sku_counts[a],
            n * num_orders / sku_counts[a] / sku_counts[b],
        )
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    actual_df = compute_pair_affinity(
        make_order_lines(spark, baskets), block_size=block_size
    )
    assert_same_rows(actual_df.collect(), expected)


def test_large_order_is_counted_without_pair_explosion(spark):
    pairs = compute_pair_affinity(
        make_skewed_order_lines(spark, skus=100_000, copies=1)
    )
    assert shown(pairs.groupBy("orders_both", "orders_a").count()) == [(2, 2, 50_000)]


@pytest.mark.parametrize(("min_orders", "one_in", "needed"), [(5, 1000, 5), (2, 6, 8)])
def test_frequent_itemsets_match_brute_force(spark, min_orders, one_in, needed):
    baskets = random_baskets(2, [1, 2, 3, 5, 7] * 9, skus=7)
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = [
        ("|".join(skus), len(skus), n, n / len(baskets))
        for skus, n in itemset_counts.items()
        if n >= needed
    ]
    assert max(size for _, size, _, _ in expected) >= 3
    actual_df = find_frequent_itemsets(
        make_order_lines(spark, baskets), min_orders, one_in
    )
    assert_same_rows(actual_df.collect(), expected)


def test_frequent_itemsets_handle_basket_with_many_frequent_skus(spark):
    itemsets = find_frequent_itemsets(
        make_skewed_order_lines(spark, skus=1500, copies=4)
    )
    assert shown(itemsets.groupBy("bundle_size", "order_count").agg(F.count("*"))) == [
        (2, 5, 750)
    ]
