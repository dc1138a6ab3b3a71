"""Cleaned tables for the email and social channels. All transformations are narrow (no shuffle)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import time_of_day
from tallyhouse.sources.schemas import CLEANED_SCHEMAS, SOCIAL_METRICS


def facebook_days(raw: DataFrame) -> DataFrame:
    """Select the daily Facebook metrics as reported, preserving nulls."""
    return raw.select(*CLEANED_SCHEMAS["facebook_data"].names)


def instagram_days(raw: DataFrame) -> DataFrame:
    """Align Instagram's column naming and order with Facebook's, and fill null follows with 0."""
    return (
        raw.withColumnRenamed("instagram_interaction", "instagram_interactions")
        .fillna(0, ["instagram_follows"])
        .select(*CLEANED_SCHEMAS["instagram_data"].names)
    )


def standardise_channel_columns(daily_metrics: DataFrame, channel: str) -> DataFrame:
    """Rename one channel's cleaned columns to channel-agnostic names and add a channel column."""
    return daily_metrics.select(
        F.lit(channel).alias("channel"),
        F.col(f"{channel}_date").alias("metric_date"),
        *(F.col(f"{channel}_{metric}").alias(metric) for metric in SOCIAL_METRICS),
    )


def social_days(facebook: DataFrame, instagram: DataFrame) -> DataFrame:
    """Union the cleaned Facebook and Instagram tables."""
    return standardise_channel_columns(facebook, "facebook").unionByName(
        standardise_channel_columns(instagram, "instagram")
    )


def email_campaigns(raw: DataFrame) -> DataFrame:
    """Drop title and subject from campaign reports and split the send timestamp into date and time."""
    sent_at = F.col("send_date")
    campaigns = raw.withColumns(
        {"send_time": time_of_day(sent_at), "send_date": sent_at.cast("date")}
    )
    return campaigns.select(*CLEANED_SCHEMAS["email_campaigns"].names)
