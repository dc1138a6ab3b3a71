"""Aggregate state for updating the product summary incrementally, without rescanning history.

Each SKU's state holds additive sums and counts, plus three non-additive min/max values. Orders are
always replaced in full, so the distinct order count is additive too. The state also stores partial
aggregates per order number range, so a deleted min/max value can be recomputed by scanning a
single range. Order lines must include their range in the `KEY_RANGE` column.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import any_of
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.operators.orders import (
    has_usable_price,
    price_recency_struct,
    normalised_sku,
)
from tallyhouse.sources.scratch import checkpoint, materialize_lookup, spill
from tallyhouse.sources.tables import KEY_RANGE, collect_key_ranges

_MEASURES = ("order_subtotal", "quantity", "order_total", "prod_item_discount")
_AGG_EXPRS = {
    f"{agg_func}_{name}": f"{agg_func}({name})"
    for name in _MEASURES
    for agg_func in ("sum", "count")
}
_ADDITIVE_COLUMNS = ("lines", "orders", *_AGG_EXPRS)
_MIN_MAX_AGGS = {
    "first_order_date": F.min,
    "last_order_date": F.max,
    "latest_price": F.max,
}
_PARTIAL_AGG_KEYS = ["prod_sku", KEY_RANGE]


def build_product_states(lines: DataFrame) -> DataFrame:
    """Build the aggregate state for every SKU in the order lines, including unpriced SKUs."""
    return _merge_partial_aggregates(_compute_partial_aggregates(lines))


def summarise_states(states: DataFrame) -> DataFrame:
    """Derive the product summary from the states, excluding SKUs without a valid price."""

    def total(name: str) -> Column:
        return F.when(F.col(f"count_{name}") > 0, F.col(f"sum_{name}"))

    def mean(name: str) -> Column:
        # A higher-precision sum would reduce the quotient's scale and cause double rounding.
        amount = F.col(f"sum_{name}").cast(MONEY_TOTAL_TYPE)
        return F.try_divide(amount, f"count_{name}").cast("decimal(16,6)")

    return states.filter(F.col("latest_price").isNotNull()).select(
        "prod_sku",
        F.col("latest_price.prod_retail_price").alias("retail_price"),
        mean("order_subtotal").alias("avg_sales_price"),
        total("quantity").alias("total_prod_quantity"),
        F.col("orders").alias("orders_with_product"),
        total("order_total").alias("total_prod_revenue"),
        total("prod_item_discount").alias("total_prod_discount"),
        mean("prod_item_discount").alias("avg_prod_discount"),
        "first_order_date",
        "last_order_date",
    )


def compute_changed_product_states(
    states: DataFrame,
    read_ranges: Callable[[Collection[int]], DataFrame],
    upserts: DataFrame,
) -> DataFrame:
    """Return updated states for the SKUs affected when `upserts` replace their stored orders.

    `read_ranges` reads the stored order lines for the given key ranges. A SKU's range is recomputed
    only if its first order date, last order date or latest price is removed. A SKU with no
    remaining order lines is returned with `lines` set to 0.
    """
    upsert_keys = materialize_lookup(upserts.select("order_num").distinct())
    removed = read_ranges(collect_key_ranges(upserts)).join(
        upsert_keys, "order_num", "left_semi"
    )
    removed = removed.withColumn("side", F.lit("removed"))
    changes = spill(removed.unionByName(upserts.withColumn("side", F.lit("added"))))
    affected_states = states.join(
        materialize_lookup(changes.select(normalised_sku()).distinct()),
        "prod_sku",
        "left_semi",
    )
    stored = affected_states.select(
        "prod_sku", F.inline("parts"), F.lit("stored").alias("side")
    )

    adjusted = checkpoint(
        _apply_deltas(stored.unionByName(_compute_partial_aggregates(changes, "side")))
    )
    partials = adjusted.filter(~F.col("in_doubt")).drop("in_doubt")
    invalidated = adjusted.filter("in_doubt")
    if key_ranges := collect_key_ranges(invalidated):
        lines = (
            read_ranges(key_ranges)
            .join(upsert_keys, "order_num", "left_anti")
            .unionByName(upserts)
        )
        lines = lines.withColumn("prod_sku", normalised_sku())
        to_recompute = lines.join(
            materialize_lookup(invalidated.select(*_PARTIAL_AGG_KEYS)),
            _PARTIAL_AGG_KEYS,
            "left_semi",
        )
        partials = partials.unionByName(
            _compute_partial_aggregates(spill(to_recompute))
        )
    return _merge_partial_aggregates(partials)


def _compute_partial_aggregates(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate order lines by SKU, key range and any `extra_keys`."""
    lines = lines.filter(F.col("prod_sku").isNotNull())
    group_keys = [normalised_sku(), KEY_RANGE, *extra_keys]
    aggregates = lines.groupBy(*group_keys).agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_num").alias("orders"),
        *(F.expr(agg_expr).alias(name) for name, agg_expr in _AGG_EXPRS.items()),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    # Aggregate prices separately: max over a struct needs a sort that the other aggregates don't.
    priced_groups = lines.filter(has_usable_price()).groupBy(*group_keys)
    prices = priced_groups.agg(F.max(price_recency_struct()).alias("latest_price"))
    return aggregates.join(prices, [*_PARTIAL_AGG_KEYS, *extra_keys], "left")


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    def null_if_no_lines(value: Column) -> Column:
        return F.when(F.col("lines") > 0, value)

    partial_struct = F.struct(KEY_RANGE, *_ADDITIVE_COLUMNS, *_MIN_MAX_AGGS)
    return partials.groupBy("prod_sku").agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS),
        *(
            agg_func(null_if_no_lines(F.col(name))).alias(name)
            for name, agg_func in _MIN_MAX_AGGS.items()
        ),
        F.collect_list(null_if_no_lines(partial_struct)).alias("parts"),
    )


def _apply_deltas(partials: DataFrame) -> DataFrame:
    """Update each partial aggregate as stored + added - removed.

    The in_doubt column flags groups whose min/max value may have been removed with its order line.
    """

    def col_for_sides(sides: str, name: str) -> Column:
        return F.when(F.col("side").isin(sides.split()), F.col(name))

    sums = [
        F.expr(f"sum(if(side = 'removed', -{name}, {name})) AS {name}")
        for name in _ADDITIVE_COLUMNS
    ]
    min_max_exprs = {
        name: agg_func(col_for_sides("stored added", name))
        for name, agg_func in _MIN_MAX_AGGS.items()
    }
    needs_recompute = any_of(
        agg_expr.isNotNull()
        & agg_expr.eqNullSafe(F.max(col_for_sides("removed", name)))
        & ~agg_expr.eqNullSafe(F.max(col_for_sides("added", name)))
        for name, agg_expr in min_max_exprs.items()
    )
    return (
        partials.groupBy(*_PARTIAL_AGG_KEYS)
        .agg(
            *sums,
            *(agg_expr.alias(name) for name, agg_expr in min_max_exprs.items()),
            needs_recompute.alias("in_doubt"),
        )
        .withColumn("in_doubt", F.col("in_doubt") & (F.col("lines") > 0))
    )
