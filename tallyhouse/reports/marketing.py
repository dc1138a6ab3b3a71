"""Email and social channel performance. Rates are computed from counts, never averaged."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    PLACEHOLDER_DATE,
    GRAINS,
    month_start,
    explode_periods,
)
from tallyhouse.functions.numbers import money_or_zero, safe_divide
from tallyhouse.functions.text import normalize_text_key
from tallyhouse.sources.schemas import SOCIAL_METRICS
from tallyhouse.sources.scratch import materialize_lookup

# Maps each email rate to its (numerator, denominator) columns.
EMAIL_RATES = {
    "delivery_rate": ("successful_deliveries", "total_recipients"),
    "bounce_rate": ("total_bounces", "total_recipients"),
    "open_rate": ("unique_opens", "successful_deliveries"),
    "click_rate": ("unique_clicks", "successful_deliveries"),
    "ctor": ("unique_clicks", "unique_opens"),
}


def social_engagement(
    social_daily: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate social metrics by channel and period. `ctr` is link clicks divided by reach."""
    return (
        social_daily.filter(F.col("metric_date").isNotNull())
        .select("*", explode_periods("metric_date", grains))
        .groupBy("channel", "grain", "period_start")
        .agg(
            F.count_distinct("metric_date").alias("days_reported"),
            *(F.sum(metric).alias(metric) for metric in SOCIAL_METRICS),
        )
        .withColumn("ctr", safe_divide("link_clicks", "reach"))
    )


def campaign_performance(campaigns: DataFrame) -> DataFrame:
    """Recompute the rates for each campaign report, since some stored rates are percentages."""
    return campaigns.select(
        "unique_id",
        "email_audience",
        "send_date",
        "successful_deliveries",
        *_email_rates(F.col),
    )


def audience_trend(campaigns: DataFrame) -> DataFrame:
    """Compute reach, unsubscribes and rates by audience and month. Blank audiences map to null."""
    audience = F.nullif(normalize_text_key("email_audience"), F.lit(""))
    return (
        campaigns.filter(F.col("send_date") != PLACEHOLDER_DATE)
        .groupBy(
            audience.alias("audience"), month_start("send_date").alias("month_start")
        )
        .agg(
            F.count("*").alias("campaigns"),
            F.sum("total_recipients").alias("recipients"),
            F.sum("successful_deliveries").alias("deliveries"),
            F.sum("email_unsubscribes").alias("unsubscribes"),
            *_email_rates(F.sum),
        )
    )


def top_campaigns(
    performance: DataFrame,
    metrics: Sequence[str] = ("open_rate", "click_rate", "ctor"),
    k: int = 10,
) -> DataFrame:
    """Return the top `k` campaign reports for each metric, breaking ties by most deliveries."""
    sort_order = [
        F.desc("metric_value"),
        F.desc_nulls_last("successful_deliveries"),
        F.asc_nulls_last("unique_id"),
        F.asc_nulls_last("send_date"),
    ]
    id_cols = ["unique_id", "send_date", "successful_deliveries"]
    # Spark pushes the rank limit below the shuffle, so each task emits only its local top k.
    rank = F.row_number().over(Window.partitionBy("metric").orderBy(*sort_order))
    return (
        performance.unpivot(id_cols, list(metrics), "metric", "metric_value")
        .filter(F.col("metric_value").isNotNull())
        .select("metric", rank.alias("campaign_rank"), *id_cols, "metric_value")
        .filter(F.col("campaign_rank") <= k)
    )


def campaign_sales_lift(
    campaigns: DataFrame, order_lines: DataFrame, window_days: int = 3
) -> DataFrame:
    """Compare sales over `window_days` from each send date with the same weekdays a week earlier.

    Sales are pre-aggregated by candidate send date to avoid joining order lines to campaigns.
    """
    daily_sales = order_lines.groupBy("order_date").agg(
        F.sum("order_total").alias("sales")
    )
    lags = [
        F.struct(
            F.lit(weeks_back).alias("weeks_back"),
            F.lit(day - 7 * weeks_back).alias("lag"),
        )
        for weeks_back in (0, 1)
        for day in range(window_days)
    ]
    sales_by_send_date = (
        daily_sales.select("*", F.inline(F.array(*lags)))
        .groupBy(F.date_sub("order_date", "lag").alias("send_date"))
        .agg(
            F.sum(F.when(F.col("weeks_back") == 1, F.col("sales"))).alias("before"),
            F.sum(F.when(F.col("weeks_back") == 0, F.col("sales"))).alias("after"),
        )
    )
    sends = (
        campaigns.filter(
            F.col("unique_id").isNotNull() & (F.col("send_date") != PLACEHOLDER_DATE)
        )
        .select(normalize_text_key("unique_id").alias("unique_id"), "send_date")
        .distinct()
    )
    sales_before = money_or_zero("before")
    sales_after = money_or_zero("after")
    return sends.join(
        materialize_lookup(sales_by_send_date), "send_date", "left"
    ).select(
        "unique_id",
        "send_date",
        sales_before.alias("sales_before"),
        sales_after.alias("sales_after"),
        F.when(
            sales_before > 0,
            safe_divide(100 * (sales_after - sales_before), sales_before),
        ).alias("lift_pct"),
    )


def _email_rates(get_count: Callable[[str], Column]) -> list[Column]:
    return [
        safe_divide(get_count(numerator), get_count(denominator)).alias(rate)
        for rate, (numerator, denominator) in EMAIL_RATES.items()
    ]
