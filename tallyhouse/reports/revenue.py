"""Revenue time series reports, built from daily or monthly aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    GRAINS,
    DateRange,
    to_month_index,
    month_start,
    explode_periods,
)
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_sum,
    money_sum_or_zero,
    safe_divide,
)
from tallyhouse.operators.marts import REVENUE_WINDOW

_LABEL_COLUMNS = ["revenue_type", "retail_revenue_source"]


def revenue_by_day(revenue: DataFrame) -> DataFrame:
    """Return the transaction count and total revenue per `date_key`, across all revenue types."""
    return revenue.groupBy(F.col("transaction_date").alias("date_key")).agg(
        F.count("*").alias("transactions"),
        money_sum("transaction_amount").alias("total_revenue"),
    )


def revenue_trend(revenue: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate dated revenue by period (month, quarter or year), type and sales channel."""
    monthly_totals = (
        revenue.filter(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"), *_LABEL_COLUMNS)
        .agg(F.count("*").alias("lines"), F.sum("transaction_amount").alias("amount"))
    )
    return (
        monthly_totals.select("*", explode_periods("month", grains))
        .groupBy("grain", "period_start", *_LABEL_COLUMNS)
        .agg(
            F.sum("lines").alias("transactions"),
            money_sum("amount").alias("total_revenue"),
        )
    )


def year_over_year(trend: DataFrame) -> DataFrame:
    """Compare each `revenue_trend` row with the same period a year earlier, if it has revenue."""
    prior_year_window = (
        Window.partitionBy("grain", *_LABEL_COLUMNS)
        .orderBy(to_month_index("period_start"))
        .rangeBetween(-12, -12)
    )
    current_revenue = F.col("total_revenue")
    prior_revenue = F.col("prior_revenue")
    return (
        trend.drop("transactions")
        .withColumn("prior_revenue", F.max(current_revenue).over(prior_year_window))
        .withColumn(
            "yoy_pct",
            safe_divide(100 * (current_revenue - prior_revenue), F.abs(prior_revenue)),
        )
    )


def lifetime_totals(revenue: DataFrame) -> DataFrame:
    """Roll up all-time revenue by type and channel. `total_level` identifies the rollup level."""
    channel_totals = revenue.groupBy(*_LABEL_COLUMNS).agg(
        F.count("*").alias("lines"),
        F.sum("transaction_amount").alias("amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    # A rollup over empty input has no grand total, so add a placeholder row with a zero count.
    placeholder_row = revenue.sparkSession.range(1, numPartitions=1).toDF("lines")
    level = F.when(F.grouping_id() == 0, "channel").when(F.grouping_id() == 1, "type")
    totals = (
        channel_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*_LABEL_COLUMNS)
        .agg(
            level.otherwise("all").alias("total_level"),
            F.sum("lines").alias("transactions"),
            money_sum("amount").alias("total_revenue"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return totals.filter(
        (F.col("transactions") > 0) | (F.col("total_level") == "all")
    ).select(
        "total_level",
        *_LABEL_COLUMNS,
        "transactions",
        "total_revenue",
        "first_date",
        "last_date",
    )


def event_revenue(revenue: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate all revenue on special event days by event and calendar year."""
    event_days = dim_date.filter(F.col("special_event").isNotNull())
    return (
        event_days.join(revenue_by_day(revenue), "date_key", "left")
        .groupBy("special_event", F.col("year").alias("event_year"))
        .agg(
            F.count("*").alias("event_days"),
            F.zeroifnull(F.sum("transactions")).alias("transactions"),
            money_sum_or_zero("total_revenue").alias("total_revenue"),
        )
        .withColumn("revenue_per_day", safe_divide("total_revenue", "event_days"))
    )


def revenue_by_day_kind(
    daily_revenue: DataFrame,
    dim_date: DataFrame,
    date_range: DateRange = REVENUE_WINDOW,
) -> DataFrame:
    """Average daily revenue by season, weekend, holiday and event, including zero-revenue days."""
    totals = daily_revenue.groupBy(F.col("transaction_date").alias("date_key")).agg(
        F.sum("total_revenue").alias("amount")
    )
    return (
        dim_date.filter(F.col("date_key").between(*date_range))
        .join(totals, "date_key", "left")
        .groupBy(
            "season",
            "is_weekend",
            "is_holiday",
            F.isnotnull("special_event").alias("has_event"),
        )
        .agg(
            F.count("*").alias("day_count"),
            money_sum_or_zero("amount").alias("total_revenue"),
        )
        .withColumn("revenue_per_day", safe_divide("total_revenue", "day_count"))
    )


def running_totals(
    daily_revenue: DataFrame,
    date_range: DateRange = REVENUE_WINDOW,
    trailing_days: int = 28,
) -> DataFrame:
    """Zero-fill gaps in daily revenue and add trailing and year-to-date totals per revenue type."""
    day = F.col("transaction_date")
    type_window = Window.partitionBy("revenue_type").orderBy(day)
    # Each row covers the dates until the next row; a type's first row also covers earlier dates.
    covered_dates = F.sequence(
        F.when(
            F.lag(day).over(type_window).isNull(), F.lit(date_range.first)
        ).otherwise(day),
        F.coalesce(
            F.date_sub(F.lead(day).over(type_window), 1), F.lit(date_range.last)
        ),
    )
    revenue_or_zero = F.when(day == F.col("covered"), F.col("total_revenue")).otherwise(
        0
    )
    gap_filled = (
        daily_revenue.filter(day.between(*date_range))
        .withColumn("covered", covered_dates)
        .withColumn("covered", F.explode("covered"))
        .select(
            F.col("covered").alias("transaction_date"),
            "revenue_type",
            revenue_or_zero.cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
        )
    )
    window_specs = {
        f"trailing_{trailing_days}_days": type_window.rowsBetween(1 - trailing_days, 0),
        "year_to_date": Window.partitionBy("revenue_type", F.year(day)).orderBy(day),
    }
    return gap_filled.withColumns(
        {
            name: F.sum("total_revenue").over(spec).cast(MONEY_TOTAL_TYPE)
            for name, spec in window_specs.items()
        }
    )
