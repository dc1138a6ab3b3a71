"""Product reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import baskets, history
from tallyhouse.queries.layers import Layers
from tallyhouse.queries.settings import as_of
from tallyhouse.reports import estimates, products


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten SKUs by total sales."""
    return products.top_products(Layers(spark, sf_dir).product_summary())


def product_inventory_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each priced SKU as active or stale based on its last sale date."""
    return products.inventory_status(
        Layers(spark, sf_dir).product_summary(), as_of(spark)
    )


def product_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each SKU's list price, with sales per version."""
    return history.build_product_price_history(
        Layers(spark, sf_dir).raw("order_details")
    )


def product_pair_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of SKUs purchased together."""
    return baskets.compute_pair_affinity(Layers(spark, sf_dir).silver("order_details"))


def frequent_product_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all frequent itemsets of SKUs ordered together."""
    return baskets.find_frequent_itemsets(Layers(spark, sf_dir).silver("order_details"))


def approx_best_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SKUs that appear on at least 1% of a year's order lines, with approximate counts."""
    return estimates.estimate_best_sellers(
        Layers(spark, sf_dir).silver("order_details")
    )
