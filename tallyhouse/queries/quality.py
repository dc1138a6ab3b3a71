"""Data quality checks and reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import quality
from tallyhouse.plans.quality import run_quality_checks
from tallyhouse.plans.silver import load_silver
from tallyhouse.queries.layers import Layers, scratch_batch
from tallyhouse.reports import data_health, reconciliation


def quality_check_suite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the silver layer, run all eleven data quality checks and return their results."""
    with scratch_batch(spark) as batch:
        load_silver(batch, Layers(spark, sf_dir).raw_feeds())
        return run_quality_checks(batch)


def review_complete_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers flagged as complete, for manual review."""
    return quality.complete_customers(Layers(spark, sf_dir).silver("dim_customers"))


def review_revenue_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find revenue rows missing a type or channel, and lodging payouts whose payer needs review."""
    return quality.find_revenue_issues(Layers(spark, sf_dir).silver("revenue"))


def check_order_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order lines with a missing order number."""
    return quality.unnumbered_order_lines(Layers(spark, sf_dir).silver("order_details"))


def check_social_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate dates within each social channel."""
    return quality.repeated_social_dates(Layers(spark, sf_dir).social_days())


def check_social_null_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find social media rows that still have null metrics after cleaning."""
    return quality.incomplete_social_days(Layers(spark, sf_dir).social_days())


def check_campaign_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate campaign IDs."""
    return quality.repeated_campaign_ids(
        Layers(spark, sf_dir).silver("email_campaigns")
    )


def check_campaign_blanks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find campaigns with a blank audience or send date."""
    invalid_df = quality.blank_campaigns(
        Layers(spark, sf_dir).silver("email_campaigns")
    )
    return invalid_df.select(
        "unique_id", "email_audience", "send_date", "blank_audience", "blank_date"
    )


def reconcile_gold_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile raw rows to each gold view, reporting included rows and exclusion reasons."""
    layers = Layers(spark, sf_dir)
    return reconciliation.reconcile_raw_lines(
        layers.raw("bank_transactions"), layers.raw("order_details")
    )


def bank_cash_injections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report monthly owner cash injections, which are excluded from the revenue table."""
    return reconciliation.cash_injections(
        Layers(spark, sf_dir).raw("bank_transactions")
    )


def card_deposit_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile monthly order sales against card deposits received by the bank."""
    layers = Layers(spark, sf_dir)
    return reconciliation.reconcile_card_deposits(
        layers.silver("order_details"), layers.silver("revenue")
    )


def repeated_order_line_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much exact duplicate order lines add to reported sales each month."""
    return reconciliation.duplicate_line_impact(
        Layers(spark, sf_dir).raw("order_details")
    )


def unmatched_bank_wordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize bank credit descriptions that match no rule, with amounts and the closest rule."""
    return data_health.find_unmatched_descriptions(
        Layers(spark, sf_dir).silver("revenue")
    )


def check_order_arithmetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report order lines whose total does not equal subtotal plus taxes, by month."""
    return data_health.reconcile_order_totals(
        Layers(spark, sf_dir).silver("order_details")
    )


def raw_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile null, blank and whitespace-padded values in every column of the five feeds."""
    return data_health.profile_columns(Layers(spark, sf_dir).raw_feeds())
