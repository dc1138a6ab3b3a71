"""Queries that load silver tables from a directory of typed feeds and return the stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.marketing import social_days
from tallyhouse.operators.revenue import masked_revenue
from tallyhouse.plans.refresh import compute_control_totals
from tallyhouse.plans.silver import (
    load_calendar,
    load_events,
    load_silver,
    build_table_specs,
)
from tallyhouse.queries.layers import scratch_batch
from tallyhouse.queries.settings import get_masking_salt
from tallyhouse.sources.deliveries import read_event_list
from tallyhouse.sources.inputs import read_input, read_raw_tables
from tallyhouse.sources.schemas import LOAD_TIME, MONEY
from tallyhouse.sources.warehouse import Warehouse

# The column summed for each table's control total, a quick check that the load is complete.
CONTROL_COLUMNS = {
    "order_details": "order_total",
    "dim_customers": "cust_tenure_days",
    "dim_products": "prod_retail_price",
    "revenue": "transaction_amount",
    "facebook_data": "facebook_follows",
    "instagram_data": "instagram_follows",
    "email_campaigns": "total_recipients",
}


def silver_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all seven silver tables and return each table's row count and control total."""
    tables = list(build_table_specs())
    totals = compute_control_totals(
        _load_silver_warehouse(spark, sf_dir, *tables), "silver", CONTROL_COLUMNS
    )
    step_no = F.array_position(F.lit(tables), F.col("table_name")).cast("int")
    return totals.select(
        step_no.alias("step_no"), "table_name", "row_count", "control_total"
    )


def silver_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order fact table: all order lines, with PII removed."""
    return _load_and_read_table(spark, sf_dir, "order_details")


def silver_dim_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer dimension with latest attributes, tenure and completeness."""
    return _load_and_read_table(spark, sf_dir, "dim_customers")


def silver_dim_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the product dimension with the latest valid list price for each SKU."""
    return _load_and_read_table(spark, sf_dir, "dim_products")


def silver_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bank transactions classified by revenue type and channel, with unmasked amounts."""
    revenue = _load_and_read_table(spark, sf_dir, "revenue")
    return revenue.withColumn(
        "transaction_amount", F.col("transaction_amount").cast(MONEY)
    )


def silver_revenue_masked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store masked revenue and return masked and original amounts. Originals are not stored."""
    salt = get_masking_salt(spark)
    _load_silver_warehouse(spark, sf_dir, "revenue", salt=salt)
    return masked_revenue(read_input(spark, sf_dir, "bank_transactions"), salt).select(
        "transaction_date",
        "transaction_name",
        "revenue_type",
        "retail_revenue_source",
        "true_amount",
        "transaction_amount",
    )


def silver_social_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cleaned daily Facebook and Instagram metrics in a common schema."""
    tables = ("facebook_data", "instagram_data")
    warehouse = _load_silver_warehouse(spark, sf_dir, *tables)
    return social_days(*(warehouse.read("silver", table) for table in tables))


def silver_email_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return campaign reports without title or subject, with separate send date and time."""
    return _load_and_read_table(spark, sf_dir, "email_campaigns")


def silver_event_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the manually entered special events with parsed dates."""
    with scratch_batch(spark) as batch:
        load_events(batch, read_event_list(spark, sf_dir))
    return batch.warehouse.read("silver", "special_events_calendar").drop(LOAD_TIME)


def silver_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date dimension with seasons, weekends, holidays and special events."""
    return (
        _load_calendar_warehouse(spark, sf_dir)
        .read("silver", "dim_date")
        .drop(LOAD_TIME)
    )


def _load_calendar_warehouse(spark: SparkSession, input_dir: str) -> Warehouse:
    with scratch_batch(spark) as batch:
        load_calendar(batch, read_event_list(spark, input_dir))
    return batch.warehouse


def _load_silver_warehouse(
    spark: SparkSession, input_dir: str, *tables: str, salt: str | None = None
) -> Warehouse:
    raw_tables = read_raw_tables(
        spark, input_dir, {build_table_specs()[table].feed for table in tables}
    )
    with scratch_batch(spark) as batch:
        load_silver(batch, raw_tables, tables, salt)
    return batch.warehouse


def _load_and_read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return (
        _load_silver_warehouse(spark, input_dir, table)
        .read("silver", table)
        .drop(LOAD_TIME)
    )
