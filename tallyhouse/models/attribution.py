"""Estimate incremental revenue from marketing, controlling for calendar effects."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, safe_divide
from tallyhouse.functions.text import normalize_text_key
from tallyhouse.models.linear import fit_linear_model
from tallyhouse.models.seasonality import calendar_features, has_event
from tallyhouse.operators.calendar import CALENDAR_RANGE
from tallyhouse.reports.revenue import revenue_by_day
from tallyhouse.sources.schemas import SOCIAL_CHANNELS
from tallyhouse.sources.scratch import checkpoint

CHANNELS = ("email", *SOCIAL_CHANNELS)
SOURCES = (*CHANNELS, "special_events")
BASELINE = "season_and_trend"


def attribute_revenue(
    revenue: DataFrame,
    campaigns: DataFrame,
    daily_social: DataFrame,
    dim_date: DataFrame,
    carry_over_days: int = 3,
) -> DataFrame:
    """Attribute revenue to email, each social channel, special events and the baseline.

    Only revenue with a date and a revenue type is included. Daily revenue is modelled as calendar
    effects times a multiplier per source. `effect` is the log of that multiplier on an event day,
    or on a day of average channel exposure. An effect within two standard errors of zero is not
    statistically significant. Effects are correlational, not experimental, and may be negative.
    The attributed amounts sum to the total revenue.
    """
    controls = calendar_features(CALENDAR_RANGE.last)
    daily_df = _build_daily_series(revenue, campaigns, daily_social, dim_date)
    daily_df = checkpoint(
        _with_exposures(daily_df, carry_over_days).withColumns(
            {**controls, "takings": F.greatest("total_revenue", F.lit(0))}
        )
    )
    model = fit_linear_model(
        daily_df, [*SOURCES, *controls], "takings", "poisson", with_errors=True
    )

    log_lifts = {
        source: F.col(source) * model.weights.get(source, 0.0) for source in SOURCES
    }
    total_log_lift = sum(log_lifts.values(), F.lit(0.0))
    amount = F.col("total_revenue").cast("double")
    expected = model.predict()
    # Allocate daily uplift, amount * (1 - exp(-total_log_lift)), in proportion to each log lift.
    uplift_scale = amount * F.coalesce(
        F.try_divide(-F.expm1(-total_log_lift), total_log_lift), F.lit(1.0)
    )
    degrees_of_freedom = F.greatest(F.count("*") - len(model.weights) - 1, F.lit(1))
    pearson_chi2 = F.sum(F.try_divide((F.col("takings") - expected) ** 2, expected))
    totals = daily_df.agg(
        F.sum(amount).alias("total"),
        # Revenue is overdispersed relative to Poisson counts, so scale up the standard errors.
        F.sqrt(pearson_chi2 / degrees_of_freedom).alias("spread"),
        F.sum(amount * F.exp(-total_log_lift)).alias(BASELINE),
        *(
            F.sum(uplift_scale * log_lift).alias(source)
            for source, log_lift in log_lifts.items()
        ),
    )

    def build_attribution_row(source: str) -> Column:
        attributed = F.zeroifnull(source)
        std_error = F.lit(model.standard_errors.get(source))
        return F.struct(
            F.lit(source).alias("source"),
            F.lit(model.weights.get(source)).cast("double").alias("effect"),
            F.round(std_error * F.col("spread"), 6).alias("standard_error"),
            attributed.cast(MONEY_TOTAL_TYPE).alias("attributed_revenue"),
            F.round(safe_divide(attributed, "total"), 6).alias("revenue_share"),
        )

    return totals.select(
        F.inline(F.array(*map(build_attribution_row, (BASELINE, *SOURCES))))
    )


def _build_daily_series(
    revenue: DataFrame,
    campaigns: DataFrame,
    daily_social: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Return daily revenue and reach per channel, from the first revenue date to the last.

    Duplicate campaigns and duplicate daily social metrics are counted once.
    """
    email_reach = (
        campaigns.groupBy(
            F.col("send_date").alias("date_key"), normalize_text_key("unique_id")
        )
        .agg(F.max("successful_deliveries").alias("delivered"))
        .groupBy("date_key")
        .agg(F.sum("delivered").alias("email"))
    )
    social_reach = (
        daily_social.groupBy(F.col("metric_date").alias("date_key"))
        .pivot("channel", list(SOCIAL_CHANNELS))
        .agg(F.avg("reach"))
    )
    daily_revenue = revenue_by_day(revenue.filter(F.col("revenue_type").isNotNull()))
    revenue_date = F.when(F.isnotnull("total_revenue"), F.col("date_key"))
    start = F.min(revenue_date).over(_full_series_window())
    end = F.max(revenue_date).over(_full_series_window())
    return (
        dim_date.join(daily_revenue, "date_key", "left")
        .join(email_reach, "date_key", "left")
        .join(social_reach, "date_key", "left")
        .withColumn("trading", F.col("date_key").between(start, end))
        .filter("trading")
        .fillna(0, ["total_revenue", "email"])
    )


def _with_exposures(daily_df: DataFrame, carry_over_days: int) -> DataFrame:
    """Convert channel reach to exposure with carryover and saturation, scaled to 1 at mean reach.

    Days with no data for a social channel are imputed with the trailing average.
    """
    trailing_window = (
        _full_series_window().orderBy("date_key").rowsBetween(1 - carry_over_days, 0)
    )
    adstock = {
        name: F.greatest(F.avg(name).over(trailing_window), F.lit(0.0))
        for name in CHANNELS
    }
    scaled = {
        name: safe_divide(name, F.avg(name).over(_full_series_window()))
        for name in CHANNELS
    }
    exposures = {
        name: F.log2(1 + F.zeroifnull(reach)) for name, reach in scaled.items()
    }
    return daily_df.withColumns(adstock).withColumns(
        {**exposures, "special_events": has_event()}
    )


def _full_series_window() -> WindowSpec:
    """Return an unpartitioned window. The series has only one row per calendar day."""
    return Window.partitionBy()
