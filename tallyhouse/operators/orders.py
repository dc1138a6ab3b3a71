"""Build the order fact table and the product dimension from raw order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text_key
from tallyhouse.sources.schemas import CLEANED_SCHEMAS


def normalised_sku() -> Column:
    """Return prod_sku normalised for case and trailing spaces."""
    return normalize_text_key("prod_sku").alias("prod_sku")


def has_usable_price() -> Column:
    return F.col("prod_retail_price") > 0


def price_recency_struct() -> Column:
    """Return a struct whose maximum is the latest retail price, with ties going to the highest."""
    return F.struct("order_date", "order_num", "prod_retail_price")


def order_lines(orders: DataFrame) -> DataFrame:
    """Drop customer and product attributes from raw order lines. Duplicates are preserved."""
    return orders.select(*CLEANED_SCHEMAS["order_details"].names)


def get_latest_prices(
    orders: DataFrame, keep_unpriced: bool = False, **totals: Column
) -> DataFrame:
    """Return the latest positive price and its date for each SKU. Supports streaming input.

    A later line without a valid price never overrides an earlier price. Such lines are filtered
    out unless `keep_unpriced` is set, in which case SKUs with no valid price get a null price.
    `totals` maps output column names to additional aggregates over the retained lines.
    """
    lines = orders.filter(F.col("prod_sku").isNotNull())
    if keep_unpriced:
        latest = F.max(F.when(has_usable_price(), price_recency_struct()))
    else:
        lines = lines.filter(has_usable_price())
        latest = F.max(price_recency_struct())
    return lines.groupBy(normalised_sku()).agg(
        latest.prod_retail_price.alias("prod_retail_price"),
        latest.order_date.alias("price_date"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )


def dim_products(
    orders: DataFrame, keep_unpriced: bool = False, **totals: Column
) -> DataFrame:
    """Build the product dimension: one row per priced SKU, with its latest valid price.

    `keep_unpriced` includes unpriced SKUs and `totals` adds aggregates; see `get_latest_prices`.
    """
    return get_latest_prices(orders, keep_unpriced, **totals).drop("price_date")
