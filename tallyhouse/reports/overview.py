"""Business overview report with one row per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_or_zero
from tallyhouse.reports.revenue import revenue_by_day


def daily_overview(
    dim_date: DataFrame,
    revenue: DataFrame,
    order_lines: DataFrame,
    social_daily: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Return revenue, orders, social reach and email sends per calendar day, filling gaps with 0.

    Each source is aggregated by day before the join to avoid fan-out.
    """
    orders_by_day = order_lines.groupBy(F.col("order_date").alias("date_key"))
    daily_aggregates = [
        revenue_by_day(revenue),
        # Aggregate separately: combining two distinct counts with the sum would triple the rows.
        orders_by_day.agg(
            F.count_distinct("order_num").alias("order_count"),
            F.sum("order_total").alias("order_sales"),
        ),
        orders_by_day.agg(F.count_distinct("cust_num").alias("customers")),
        social_daily.groupBy(F.col("metric_date").alias("date_key")).agg(
            F.sum("reach").alias("social_reach")
        ),
        campaigns.groupBy(F.col("send_date").alias("date_key")).agg(
            F.count("*").alias("campaigns"),
            F.sum("total_recipients").alias("email_recipients"),
        ),
    ]
    overview = dim_date
    for aggregate in daily_aggregates:
        overview = overview.join(aggregate, "date_key", "left")
    return overview.select(
        "date_key",
        "special_event",
        money_or_zero("total_revenue").alias("revenue"),
        "order_count",
        "customers",
        money_or_zero("order_sales").alias("order_sales"),
        "social_reach",
        "campaigns",
        "email_recipients",
    ).fillna(0)
