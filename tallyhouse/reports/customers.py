"""Customer demographics and spend reports built on the customer summary."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import PLACEHOLDER_DATE, within_months
from tallyhouse.functions.numbers import money_sum_or_zero, safe_divide
from tallyhouse.functions.text import normalize_text_key
from tallyhouse.operators.hot_keys import SkewJoinTable
from tallyhouse.operators.marts import AT_RISK, ENGAGEMENT_MONTHS
from tallyhouse.operators.ranking import get_top_k

# Band labels keyed by inclusive lower bound, in ascending order.
AGE_BANDS = {
    0: "Under 25",
    25: "25-34",
    35: "35-44",
    45: "45-54",
    55: "55-64",
    65: "65+",
}
TENURE_BANDS = {0: "0", 1: "1-364", 365: "365-729", 730: "730+"}
UNKNOWN = "Unknown"


def spend_by(summary: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate customer count, orders and spend by the given columns."""
    return (
        summary.groupBy(*group_cols)
        .agg(
            F.count("*").alias("customers"),
            F.sum("cust_total_orders").alias("total_orders"),
            money_sum_or_zero("cust_total_spend").alias("total_spend"),
        )
        .withColumn("spend_per_customer", safe_divide("total_spend", "customers"))
    )


def spend_by_age(summary: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate spend by age band. Null, placeholder and future birth dates map to Unknown."""
    birth_date = F.col("cust_birth_date")
    is_before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of_date.month * 100 + as_of_date.day
    )
    age = F.when(
        birth_date != PLACEHOLDER_DATE,
        as_of_date.year - F.year(birth_date) - is_before_birthday.cast("int"),
    )
    return spend_by(summary, _assign_band(age, AGE_BANDS).alias("age_band"))


def spend_by_tenure(summary: DataFrame) -> DataFrame:
    """Aggregate spend by tenure band (days between a customer's first and last order)."""
    return spend_by(
        summary,
        _assign_band(F.col("cust_tenure_days"), TENURE_BANDS).alias("tenure_band"),
    )


def spend_by_segment(summary: DataFrame) -> DataFrame:
    """Aggregate spend by LTV bucket, engagement and loyalty; `segment_by` names the dimension."""
    segments = {
        "ltv": F.col("cust_ltv_bucket"),
        "engagement": F.col("cust_engagement_status"),
        "loyalty": normalize_text_key("cust_status"),
    }
    customer_segments = summary.withColumns(segments).unpivot(
        ["cust_total_orders", "cust_total_spend"],
        list(segments),
        "segment_by",
        "segment",
    )
    return spend_by(customer_segments, "segment_by", "segment")


def top_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customers by lifetime spend."""
    customers_with_spend = summary.filter(F.col("cust_total_spend").isNotNull()).select(
        "cust_num",
        "cust_full_name",
        "cust_total_orders",
        "cust_total_spend",
        "cust_engagement_status",
    )
    return get_top_k(
        customers_with_spend,
        k,
        [F.desc("cust_total_spend"), F.asc("cust_num")],
        "spend_rank",
    )


def compute_retention_flags(
    totals: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Flag customers as repeat (two or more orders) and retained (repeat and not dormant)."""
    is_repeat = F.col("cust_total_orders") >= 2
    not_dormant = within_months("last_order_date", ENGAGEMENT_MONTHS[AT_RISK], as_of)
    return totals.select(
        "cust_num",
        "cust_total_orders",
        "last_order_date",
        is_repeat.alias("is_repeat"),
        (is_repeat & not_dormant).alias("is_retained"),
    )


def top_cities(customers: DataFrame, order_lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` cities by order count, using each customer's current city."""
    location_cols = ["cust_city", "cust_state"]
    locations = customers.select(
        "cust_num", *(normalize_text_key(name).alias(name) for name in location_cols)
    )
    locations = locations.filter(F.col("cust_city") != "")
    locations = locations.join(
        order_lines.groupBy("cust_num").count(), "cust_num", "left"
    )
    locations = SkewJoinTable(locations, "cust_num", load="count")
    order_counts = (
        locations.join_to(
            order_lines.select("cust_num", "order_num").distinct(), "order_num"
        )
        .groupBy(*location_cols)
        .agg(F.count_distinct("order_num").alias("orders"))
    )
    city_totals = (
        locations.rows.unionByName(order_counts, allowMissingColumns=True)
        .groupBy(*location_cols)
        .agg(
            F.zeroifnull(F.sum("orders")).alias("order_count"),
            F.count("cust_num").alias("customers"),
        )
    )
    sort_order = [
        F.desc("order_count"),
        *(F.asc_nulls_last(name) for name in location_cols),
    ]
    return get_top_k(city_totals, k, sort_order, "city_rank")


def _assign_band(value: Column, bands: dict[int, str]) -> Column:
    band_cases = [
        F.when(value >= lower_bound, label)
        for lower_bound, label in reversed(bands.items())
    ]
    return F.coalesce(*band_cases, F.lit(UNKNOWN))
