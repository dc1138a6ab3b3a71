"""SCD Type 2 history of customer profiles and product prices, derived from order lines.

Lines are first aggregated to one row per key and day, so a window partition is bounded by the
number of calendar days regardless of how many lines the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum_or_zero
from tallyhouse.functions.text import normalize_text_key
from tallyhouse.operators.orders import has_usable_price, normalised_sku


def build_customer_profile_history(orders: DataFrame) -> DataFrame:
    """Return one row per version of a customer's loyalty status and address.

    Each day uses the profile of its highest order number, with ties going to the greatest profile.
    valid_from is inclusive; valid_to is exclusive, and null for the current version.
    """
    profile = F.struct(
        *(
            normalize_text_key(name).alias(name)
            for name in ("cust_status", "cust_city", "cust_state")
        ),
        "cust_zip",
    )
    daily_profiles = (
        orders.dropna(subset=["cust_num", "order_date"])
        .groupBy("cust_num", "order_date")
        .agg(F.max(F.struct("order_num", profile.alias("state"))).state.alias("state"))
    )
    return _build_scd2_versions(daily_profiles, "cust_num").select(
        "cust_num", "version_no", "state.*", "valid_from", "valid_to"
    )


def build_product_price_history(orders: DataFrame) -> DataFrame:
    """Return one row per version of a SKU's list price, with units and sales for that period.

    Days without a usable price count towards the version in effect. Days before the first version
    are dropped.
    """
    order_price = F.when(has_usable_price(), F.struct("order_num", "prod_retail_price"))
    daily_prices = (
        orders.dropna(subset=["prod_sku", "order_date"])
        .groupBy(normalised_sku(), "order_date")
        .agg(
            F.max(order_price).prod_retail_price.alias("state"),
            F.sum("quantity").alias("units"),
            F.sum("order_total").alias("order_sales"),
        )
    )
    measures = [
        F.zeroifnull(F.sum("units")).alias("units"),
        money_sum_or_zero("order_sales").alias("order_sales"),
    ]
    return _build_scd2_versions(daily_prices, "prod_sku", measures).select(
        "prod_sku",
        "version_no",
        F.col("state").alias("retail_price"),
        "valid_from",
        "valid_to",
        "units",
        "order_sales",
    )


def _build_scd2_versions(
    daily_states: DataFrame, key: str, measures: Sequence[Column] = ()
) -> DataFrame:
    """Collapse each key's runs of equal `state` into versions. A null state continues the run."""
    date_window = Window.partitionBy(key).orderBy("order_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    state = F.col("state")
    has_changed = state.isNotNull() & ~state.eqNullSafe(
        F.last(state, True).over(preceding_window)
    )
    return (
        daily_states.withColumn("changed", has_changed)
        .withColumn("version_no", F.count_if("changed").over(date_window).cast("int"))
        .filter(F.col("version_no") > 0)
        .groupBy(key, "version_no")
        .agg(
            F.max(state).alias("state"),
            F.min("order_date").alias("valid_from"),
            *measures,
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(Window.partitionBy(key).orderBy("version_no")),
        )
    )
