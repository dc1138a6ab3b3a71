"""Queries that run a streaming job over the available files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.inputs import stream_input
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.streaming import jobs
from tallyhouse.streaming.ingest import FeedIngest


def stream_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route incoming CSV lines to bronze or quarantine, and count them by feed and outcome."""
    ingest = FeedIngest(
        stream_input(spark, sf_dir, "feed_lines"), new_scratch_path(spark, "feeds")
    )
    ingest.catch_up()
    return ingest.outcomes()


def stream_revenue_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue by transaction date and type, including late-arriving transactions."""
    transactions = stream_input(spark, sf_dir, "bank_transactions")
    return jobs.live_revenue_daily(
        transactions, new_scratch_path(spark, "revenue")
    ).catch_up()


def stream_dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest valid price for each SKU, regardless of record arrival order."""
    orders = stream_input(spark, sf_dir, "order_details")
    return jobs.live_product_prices(
        orders, new_scratch_path(spark, "prices")
    ).catch_up()


def stream_customer_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's order count, spend and value bucket."""
    orders = stream_input(spark, sf_dir, "order_details")
    return jobs.live_customer_value(
        orders, new_scratch_path(spark, "customers")
    ).catch_up()


def stream_campaign_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert campaign reports, keeping the most complete report for each campaign."""
    campaigns = stream_input(spark, sf_dir, "email_campaigns")
    return jobs.live_campaigns(
        campaigns, new_scratch_path(spark, "campaigns")
    ).catch_up()
