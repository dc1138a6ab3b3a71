"""Ingest a directory of CSV feeds into the bronze layer and return the stored data."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.feeds import validate_lines
from tallyhouse.operators.marketing import social_days
from tallyhouse.plans.bronze import load_bronze, quarantine_rejected_lines
from tallyhouse.queries.layers import scratch_batch, create_scratch_warehouse
from tallyhouse.sources.deliveries import read_delivery
from tallyhouse.sources.schemas import FEED_SCHEMAS
from tallyhouse.sources.warehouse import Warehouse


def bronze_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all five feeds and return each file's status and total, invalid and loaded line counts."""
    return _load_bronze_warehouse(spark, sf_dir, *FEED_SCHEMAS).read(
        "audit", "feed_files"
    )


def bronze_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine lines that fail schema validation and return them with the reason and column."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.create("audit", ["rejected_lines"])
    quarantine_rejected_lines(warehouse, validate_lines(read_delivery(spark, sf_dir)))
    return warehouse.read("audit", "rejected_lines")


def bronze_order_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the order feed and return its valid lines as typed rows."""
    return _load_bronze_warehouse(spark, sf_dir, "order_details").read(
        "bronze", "order_details"
    )


def bronze_bank_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the bank feed and return its valid lines as typed rows."""
    return _load_bronze_warehouse(spark, sf_dir, "bank_transactions").read(
        "bronze", "bank_transactions"
    )


def bronze_email_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the email feed and return its valid lines as typed rows."""
    return _load_bronze_warehouse(spark, sf_dir, "email_campaigns").read(
        "bronze", "email_campaigns"
    )


def bronze_social_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load both social feeds and return their valid lines as typed rows with a common schema."""
    warehouse = _load_bronze_warehouse(spark, sf_dir, "facebook_data", "instagram_data")
    instagram_df = warehouse.read("bronze", "instagram_data")
    return social_days(
        warehouse.read("bronze", "facebook_data"),
        instagram_df.withColumnRenamed(
            "instagram_interaction", "instagram_interactions"
        ),
    )


def _load_bronze_warehouse(
    spark: SparkSession, source_dir: str, *feeds: str
) -> Warehouse:
    with scratch_batch(spark) as batch:
        load_bronze(batch, source_dir, feeds)
    return batch.warehouse
