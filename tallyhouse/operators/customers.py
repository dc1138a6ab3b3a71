"""The customer dimension: each account's latest details, cleaned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_text_key

# Accepted email suffixes, and the default status for a named customer who has none.
VALID_EMAIL_SUFFIXES = (".com", ".net", ".org", ".edu")
FIRST_TIME_STATUS = "1stTimeCustomer"
COMPLETE, INCOMPLETE = "Complete", "Incomplete"

# Customer attributes on an order line, in the order used to break ties on recency.
CUSTOMER_DETAIL_COLUMNS = (
    "cust_birth_date",
    "cust_first_name",
    "cust_last_name",
    "cust_email",
    "cust_city",
    "cust_state",
    "cust_zip",
    "cust_status",
)


def is_guest(first_name: Column) -> Column:
    """Return whether a first name marks a walk-in sale, or null for a null name."""
    return normalize_text_key(first_name) == "GUEST"


def extract_email_suffix(
    email: Column, suffixes: Sequence[str] = VALID_EMAIL_SUFFIXES
) -> Column:
    """Return the accepted suffix that the email ends with, or null if none matches."""
    lowercase_email = F.lower(email)
    return F.coalesce(
        *(F.when(lowercase_email.endswith(suffix), suffix) for suffix in suffixes)
    )


def clean_email(
    email: Column, suffixes: Sequence[str] = VALID_EMAIL_SUFFIXES
) -> Column:
    """Return the email if its suffix is accepted, else null. Only the suffix is validated."""
    return F.when(extract_email_suffix(email, suffixes).isNotNull(), email)


def clean_zip(zip_code: Column) -> Column:
    """Return the ZIP if it has five characters, else null. Numeric ZIPs have lost leading zeros."""
    return F.when(F.length(zip_code.cast("string")) == 5, zip_code)


def default_status(status: Column, first_name: Column) -> Column:
    """Return the loyalty status, defaulting to first-time for named, non-guest customers."""
    return F.coalesce(status, F.when(~is_guest(first_name), FIRST_TIME_STATUS))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name, or return null if either is missing."""
    return F.concat(first_name, F.lit(" "), last_name)


def completeness_flag(line: Column) -> Column:
    """Flag a line as complete if it has either name, a birth date and a valid ZIP; email is optional."""
    is_complete = (
        F.coalesce(line.cust_first_name, line.cust_last_name).isNotNull()
        & line.cust_birth_date.isNotNull()
        & clean_zip(line.cust_zip).isNotNull()
    )
    return F.when(is_complete, COMPLETE).otherwise(INCOMPLETE)


def line_recency_struct(*tie_breakers: str) -> Column:
    """Pack a line's customer details into a struct whose maximum is the most recent line."""
    return F.struct("order_date", "order_num", *tie_breakers, *CUSTOMER_DETAIL_COLUMNS)


def aggregate_customer_activity(orders: DataFrame, **totals: Column) -> DataFrame:
    """Return each customer's first order date (active_since) and latest line (latest_line).

    Both use one aggregation with a map-side combine, so the walk-in account shuffles one row per
    task regardless of its line count. `totals` are additional aggregates, keyed by column name.
    """
    return (
        orders.filter(F.col("cust_num").isNotNull())
        .groupBy("cust_num")
        .agg(
            F.min("order_date").alias("active_since"),
            F.max(line_recency_struct()).alias("latest_line"),
            *(total.alias(name) for name, total in totals.items()),
        )
    )


def build_customer_dimension(activity: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the dimension columns from `aggregate_customer_activity`, followed by `extra_cols`.

    Tenure runs from the first order to the last, not to today.
    """
    line = F.col("latest_line")
    return activity.select(
        "cust_num",
        default_status(line.cust_status, line.cust_first_name).alias("cust_status"),
        full_name(line.cust_first_name, line.cust_last_name).alias("cust_full_name"),
        "latest_line.cust_birth_date",
        "active_since",
        clean_email(line.cust_email).alias("cust_email"),
        "latest_line.cust_city",
        "latest_line.cust_state",
        clean_zip(line.cust_zip).alias("cust_zip"),
        line.order_date.alias("last_order_date"),
        F.datediff(line.order_date, "active_since").alias("cust_tenure_days"),
        completeness_flag(line).alias("data_quality_flag"),
        *extra_cols,
    )


def dim_customers(orders: DataFrame, **totals: Column) -> DataFrame:
    """Build one row per customer from their latest line. Nulls are not filled from older lines.

    `totals` are aggregates over a customer's lines, computed in the same pass, keyed by column name.
    """
    return build_customer_dimension(
        aggregate_customer_activity(orders, **totals), *totals
    )
