"""Train models on the input tables and return their results."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    attribution,
    churn,
    forecast,
    open_rate,
    recommendations,
    revenue_types,
    segments,
)
from tallyhouse.queries.layers import Layers
from tallyhouse.queries.settings import as_of, get_forecast_quarter, get_training_cutoff


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    order_lines_df = Layers(spark, sf_dir).silver("order_details")
    return segments.segment_customers(order_lines_df, as_of(spark).date())


def customer_churn_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's churn probability (no orders in the latest year) and actual outcome."""
    return churn.predict_churn(
        Layers(spark, sf_dir).silver("order_details"), get_training_cutoff(spark)
    )


def revenue_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue by type for one quarter."""
    layers = Layers(spark, sf_dir)
    quarter = get_forecast_quarter(spark)
    return forecast.forecast_revenue(
        layers.silver("revenue"), layers.dim_date(), quarter
    )


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five SKUs to each customer, excluding those already purchased."""
    order_lines_df = Layers(spark, sf_dir).silver("order_details")
    return recommendations.recommend_products(
        order_lines_df, get_training_cutoff(spark)
    )


def suggest_revenue_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a revenue type for every bank credit, including those that match no rule."""
    bank_df = Layers(spark, sf_dir).raw("bank_transactions")
    return revenue_types.suggest_revenue_types(bank_df, get_training_cutoff(spark))


def campaign_open_rate_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and actual open rates for the latest year's campaigns."""
    campaigns_df = Layers(spark, sf_dir).raw("email_campaigns")
    return open_rate.predict_open_rates(campaigns_df, get_training_cutoff(spark))


def marketing_revenue_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate revenue associated with email, each social channel and events, net of seasonality and trend."""
    layers = Layers(spark, sf_dir)
    return attribution.attribute_revenue(
        layers.silver("revenue"),
        layers.silver("email_campaigns"),
        layers.social_days(),
        layers.dim_date(),
    )
