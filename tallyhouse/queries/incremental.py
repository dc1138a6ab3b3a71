"""Initialize a table from the order history, apply incremental exports and return the result."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.incremental import (
    CustomerDimension,
    IncrementalTable,
    OrderFacts,
    ProductSummary,
)
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import new_scratch_path


def merge_order_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the exports into the order fact table, keeping the latest version of each order."""
    return _sync_and_read(OrderFacts(spark, _new_scratch_root(spark)), sf_dir).drop(
        "prod_retail_price"
    )


def upsert_dim_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new and changed customers from the exports into the customer dimension."""
    return _sync_and_read(CustomerDimension(spark, _new_scratch_root(spark)), sf_dir)


def refresh_product_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the product summary to reflect new orders, corrections and deleted order lines."""
    return _sync_and_read(ProductSummary(spark, _new_scratch_root(spark)), sf_dir)


def _new_scratch_root(spark: SparkSession) -> str:
    return new_scratch_path(spark, "incremental")


def _sync_and_read(target: IncrementalTable, input_dir: str) -> DataFrame:
    spark = target.table.spark
    target.start(read_input(spark, input_dir, "order_details"))
    target.apply(read_input(spark, input_dir, "order_exports"))
    return target.read()
