"""Customer reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import history, identity, marts
from tallyhouse.queries.layers import Layers
from tallyhouse.queries.settings import as_of
from tallyhouse.reports import customers, estimates, lifecycle


def spend_by_age_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate customer counts and spend by age band."""
    return customers.spend_by_age(
        Layers(spark, sf_dir).customer_summary(), as_of(spark).date()
    )


def spend_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate customer counts and spend by value bucket, engagement status and loyalty status."""
    return customers.spend_by_segment(Layers(spark, sf_dir).customer_summary())


def spend_by_tenure_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate customer counts and spend by tenure band."""
    return customers.spend_by_tenure(Layers(spark, sf_dir).customer_summary())


def top_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    return customers.top_customers(Layers(spark, sf_dir).customer_summary())


def customer_retention_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute repeat-buyer and retention flags for each customer."""
    totals_df = marts.customer_totals(Layers(spark, sf_dir).silver("order_details"))
    return customers.compute_retention_flags(totals_df, as_of(spark))


def top_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten customer cities by order count."""
    layers = Layers(spark, sf_dir)
    return customers.top_cities(
        layers.silver("dim_customers"), layers.silver("order_details")
    )


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention and spend in subsequent months for each monthly acquisition cohort."""
    return lifecycle.cohort_retention(Layers(spark, sf_dir).silver("order_details"))


def customer_rfm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5, relative to all others."""
    return lifecycle.rfm_scores(Layers(spark, sf_dir).silver("order_details"))


def engagement_status_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report month-over-month customer transitions between active, at-risk and dormant statuses."""
    order_lines_df = Layers(spark, sf_dir).silver("order_details")
    return lifecycle.status_migration(
        order_lines_df, marts.REVENUE_WINDOW.first, as_of(spark).date()
    )


def customer_profile_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's loyalty status and address."""
    return history.build_customer_profile_history(
        Layers(spark, sf_dir).raw("order_details")
    )


def customer_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster accounts that share an email, or a name and birth date, and total their spend."""
    return identity.build_identity_clusters(Layers(spark, sf_dir).raw("order_details"))


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customers per month and over the trailing 3 and 12 months."""
    return estimates.active_customers(Layers(spark, sf_dir).silver("order_details"))


def approx_order_value_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    return estimates.estimate_order_value_percentiles(
        Layers(spark, sf_dir).silver("order_details")
    )
