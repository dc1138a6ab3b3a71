"""Forecast daily revenue by revenue type using calendar features."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import DateRange
from tallyhouse.functions.numbers import money_or_zero
from tallyhouse.models.linear import fit_linear_model
from tallyhouse.models.seasonality import calendar_features, has_event
from tallyhouse.operators.revenue import REVENUE_TYPES
from tallyhouse.parallel import run_in_parallel
from tallyhouse.sources.scratch import checkpoint

BASELINE_DAYS = 365


def forecast_revenue(
    revenue: DataFrame,
    dim_date: DataFrame,
    horizon: DateRange,
    revenue_types: Sequence[str] = REVENUE_TYPES,
) -> DataFrame:
    """Return forecast, actual and baseline revenue for each revenue type and day in `horizon`.

    Each type has a multiplicative model of trend, seasonality, weekday, holiday and event effects,
    trained only on days before the horizon. The baseline is the daily mean of the preceding year.
    """
    day = F.col("date_key")
    type_col = F.col("revenue_type")
    actual = F.col("actual_revenue")
    features = {**calendar_features(horizon.first), "event": has_event()}
    daily_revenue = revenue.groupBy(
        F.col("transaction_date").alias("date_key"), type_col
    ).agg(F.sum("transaction_amount").alias("amount"))
    type_window = Window.partitionBy(type_col)
    in_baseline = day.between(
        horizon.first - timedelta(BASELINE_DAYS), horizon.first - timedelta(1)
    )
    baseline_total = F.zeroifnull(
        F.sum(F.when(in_baseline, F.col("amount"))).over(type_window)
    )
    has_started = F.count("amount").over(type_window.orderBy(day)) > 0
    daily_df = checkpoint(
        dim_date.filter(day <= horizon.last)
        .withColumn("revenue_type", F.explode(F.lit(list(revenue_types))))
        .join(daily_revenue, ["date_key", "revenue_type"], "left")
        .withColumn("actual_revenue", money_or_zero("amount"))
        .withColumn("baseline_revenue", baseline_total.cast("double") / BASELINE_DAYS)
        .withColumn("is_history", has_started & (day < horizon.first))
        .withColumns(features)
    )
    train_df = daily_df.filter("is_history").withColumn(
        "takings", F.greatest(actual, F.lit(0))
    )

    def forecast_for_type(revenue_type: str) -> Column:
        matches_type = type_col == revenue_type
        model = fit_linear_model(
            train_df.filter(matches_type), list(features), "takings", "poisson"
        )
        return F.when(matches_type, model.predict())

    forecasts = run_in_parallel(revenue.sparkSession, forecast_for_type, revenue_types)
    return daily_df.filter(day >= horizon.first).select(
        day.alias("transaction_date"),
        type_col,
        actual,
        "baseline_revenue",
        F.coalesce(*forecasts).alias("forecast_revenue"),
    )
