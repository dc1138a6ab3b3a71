"""Email and social media reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.layers import Layers
from tallyhouse.reports import marketing


def social_engagement_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly and quarterly engagement and click-through rates per social channel."""
    return marketing.social_engagement(Layers(spark, sf_dir).social_days())


def campaign_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute delivery, bounce, open, click and click-to-open rates for each campaign report."""
    return marketing.campaign_performance(
        Layers(spark, sf_dir).silver("email_campaigns")
    )


def audience_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly reach, unsubscribes and rates per email audience."""
    return marketing.audience_trend(Layers(spark, sf_dir).silver("email_campaigns"))


def top_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten campaigns by open, click and click-to-open rate."""
    return marketing.top_campaigns(campaign_performance(spark, sf_dir))


def campaign_sales_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare order sales in the three-day window from each send with the same days a week earlier."""
    layers = Layers(spark, sf_dir)
    campaigns_df = layers.silver("email_campaigns")
    order_lines_df = layers.silver("order_details")
    return marketing.campaign_sales_lift(campaigns_df, order_lines_df)
