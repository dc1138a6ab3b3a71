"""Data masking queries.

Results that include original values alongside masked ones are for validation and must not be shared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.sharing import (
    build_export_manifest,
    export_masked,
    release_demographics,
)
from tallyhouse.privacy import customers, figures, labels, payers, risk
from tallyhouse.privacy.phrases import TermMasker
from tallyhouse.queries.layers import Layers
from tallyhouse.queries.settings import get_masking_salt
from tallyhouse.sources.scratch import new_scratch_path


def anonymized_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a masked copy of orders, revenue and marketing metrics, and return its manifest."""
    layers = Layers(spark, sf_dir)
    output_dir = new_scratch_path(spark, "export")
    export_masked(
        layers.raw_feeds(),
        terms=layers.raw("sensitive_terms"),
        places=layers.raw("location_pool"),
        target=output_dir,
        salt=get_masking_salt(spark),
    )
    return build_export_manifest(spark, output_dir)


def pseudonymize_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace names and emails in order lines with deterministic pseudonyms."""
    orders_df = Layers(spark, sf_dir).raw("order_details")
    return customers.pseudonymize(orders_df, get_masking_salt(spark)).select(
        "order_num", "cust_num", "order_date", "prod_sku", *customers.PII_COLUMNS
    )


def randomize_customer_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer a substitute city, state and ZIP from the location pool."""
    layers = Layers(spark, sf_dir)
    customer_ids_df = layers.raw("order_details").select("cust_num").dropna().distinct()
    return customers.randomize_locations(
        customer_ids_df, layers.raw("location_pool"), get_masking_salt(spark)
    )


def mask_sensitive_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mask the listed product names and business locations in bank memos."""
    layers = Layers(spark, sf_dir)
    memos_df = layers.raw("bank_transactions").select(
        "bank_date", "bank_amount", F.col("bank_memo").alias("masked_memo")
    )
    return TermMasker(layers.raw("sensitive_terms")).mask(memos_df, "masked_memo")


def scrub_payer_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace personal names in bank transactions with placeholders, preserving classification."""
    bank_df = Layers(spark, sf_dir).raw("bank_transactions")
    return payers.scrub_payer_names(bank_df, get_masking_salt(spark))


def scrub_transfer_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scrub personal names from the disbursement account's transfers, whose memos contain many names."""
    transfers_df = Layers(spark, sf_dir).raw("bank_transfers")
    return payers.scrub_payer_names(transfers_df, get_masking_salt(spark))


def mask_revenue_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace revenue types with generic labels and drop the description and channel."""
    return labels.mask_revenue_types(Layers(spark, sf_dir).silver("revenue"))


def perturb_order_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order line's quantity and amounts, both original and scaled by a secret per-row factor."""
    amount_columns = ["order_subtotal", "order_taxes", "order_total"]
    order_lines_df = (
        Layers(spark, sf_dir)
        .raw("order_details")
        .select("order_num", "order_date", "prod_sku", "quantity", *amount_columns)
    )
    masked_df = figures.perturb_measures(
        order_lines_df, get_masking_salt(spark), ["quantity"], amount_columns, "masked_"
    )
    return masked_df.toDF(
        *(name.replace("masked_order_", "masked_") for name in masked_df.columns)
    )


def perturb_campaign_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale each campaign report's main counts by a secret per-row factor."""
    column_aliases = {
        "total_recipients": "masked_recipients",
        "successful_deliveries": "masked_deliveries",
        "total_bounces": "masked_bounces",
        "unique_opens": "masked_opens",
        "unique_clicks": "masked_clicks",
    }
    campaigns_df = Layers(spark, sf_dir).raw("email_campaigns")
    counts_df = campaigns_df.select("unique_id", "send_date", *column_aliases)
    masked_df = figures.perturb_measures(
        counts_df, get_masking_salt(spark), list(column_aliases), prefix="new_"
    )
    return masked_df.select(
        "unique_id",
        "send_date",
        "total_recipients",
        *(F.col(f"new_{name}").alias(alias) for name, alias in column_aliases.items()),
    )


def generalize_customer_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish customer birth years and locations, generalized to satisfy k-anonymity with k=5."""
    layers = Layers(spark, sf_dir)
    output_dir = new_scratch_path(spark, "demographics")
    return release_demographics(
        layers.silver("dim_customers"), layers.silver("order_details"), output_dir
    )


def reidentification_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count customers who could be re-identified from birth date and address alone."""
    return risk.reidentification_risk(Layers(spark, sf_dir).silver("dim_customers"))
