"""Revenue reports and the daily overview."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.layers import Layers
from tallyhouse.reports import overview, revenue


def revenue_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly and quarterly revenue by type and sales channel."""
    return revenue.revenue_trend(Layers(spark, sf_dir).silver("revenue"))


def revenue_year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the year-over-year change in monthly and quarterly revenue."""
    return revenue.year_over_year(revenue_trend(spark, sf_dir))


def special_event_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue received during each special event, by year."""
    layers = Layers(spark, sf_dir)
    return revenue.event_revenue(layers.silver("revenue"), layers.dim_date())


def lifetime_revenue_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate all-time revenue by type and channel, with subtotals and a grand total."""
    return revenue.lifetime_totals(Layers(spark, sf_dir).silver("revenue"))


def revenue_by_day_kind(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute revenue per day, grouped by season, weekend, holiday and event."""
    layers = Layers(spark, sf_dir)
    return revenue.revenue_by_day_kind(layers.revenue_daily(), layers.dim_date())


def revenue_running_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per type, with rolling 28-day and year-to-date totals."""
    return revenue.running_totals(Layers(spark, sf_dir).revenue_daily())


def daily_business_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine revenue, orders, social reach and email sends into one row per calendar day."""
    layers = Layers(spark, sf_dir)
    return overview.daily_overview(
        layers.dim_date(),
        layers.silver("revenue"),
        layers.silver("order_details"),
        layers.social_days(),
        layers.silver("email_campaigns"),
    )
