"""The four reporting views built on the silver tables.

A catalog can only store a view as SQL, so each view is defined once, in SQL. Each `*_sql` function
references its silver tables through `{table}` placeholders. Publishing substitutes catalog names,
while the matching function without the `_sql` suffix binds DataFrames.
"""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import DateRange, within_months_sql
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.functions.text import sql_string_literal
from tallyhouse.sources.schemas import SOCIAL_METRICS


class ValueBand(NamedTuple):
    """A lifetime spend range with inclusive bounds."""

    label: str
    lowest: int | Decimal
    highest: int | Decimal | None = None


REVENUE_WINDOW = DateRange(date(2021, 1, 1), date(2026, 1, 1))

# The business defines bands in whole dollars, so a spend of 499.50 or 999.50 matches no band.
VALUE_BANDS = (
    ValueBand("High Value", 1000),
    ValueBand("Mid Value", 500, 999),
    ValueBand("Low Value", 1, 499),
)
NO_SPEND_LABEL = "No Spend"

# Engagement status thresholds, in months since the customer's last order.
ACTIVE = "Active"
AT_RISK = "At Risk"
DORMANT = "Dormant"
ENGAGEMENT_MONTHS = {ACTIVE: 3, AT_RISK: 12}

_NORMALISED_SKU_SQL = "upper(rtrim(prod_sku))"


def ltv_bucket_sql(spend_col: str, bands: Sequence[ValueBand] = VALUE_BANDS) -> str:
    """Build a CASE expression that returns the label of the first band containing the spend."""
    conditions = {
        band.label: f"{spend_col} >= {band.lowest}"
        + ("" if band.highest is None else f" AND {spend_col} <= {band.highest}")
        for band in bands
    }
    return _case_when_sql(conditions, NO_SPEND_LABEL)


def engagement_status_sql(last_order_date_col: str, as_of: datetime | None) -> str:
    conditions = {
        status: within_months_sql(last_order_date_col, months, as_of)
        for status, months in ENGAGEMENT_MONTHS.items()
    }
    return _case_when_sql(conditions, DORMANT)


def revenue_daily_sql(date_range: DateRange = REVENUE_WINDOW) -> str:
    return f"""
        SELECT transaction_date, revenue_type,
               CAST(sum(transaction_amount) AS {MONEY_TOTAL_TYPE}) AS total_revenue
        FROM {{revenue}}
        WHERE transaction_date BETWEEN DATE '{date_range.first}' AND DATE '{date_range.last}'
        GROUP BY ALL
    """


def revenue_daily(
    revenue: DataFrame, date_range: DateRange = REVENUE_WINDOW
) -> DataFrame:
    """Sum revenue by day and type within the date range. Missing dates are not filled in."""
    return _run_sql(revenue_daily_sql(date_range), revenue=revenue)


def social_fact_sql() -> str:
    instagram_metric_order = (
        "interactions",
        "follows",
        "link_clicks",
        "reach",
        "visits",
    )
    metric_cols = ", ".join(
        [f"facebook_{metric}" for metric in SOCIAL_METRICS]
        + [f"instagram_{metric}" for metric in instagram_metric_order]
    )
    total_exprs = ", ".join(
        f"bigint(facebook_{metric}) + instagram_{metric} AS total_{metric}"
        for metric in SOCIAL_METRICS
    )
    # Number rows within each day so that only the daily counts need a single-partition window.
    return f"""
        WITH paired AS (
            SELECT facebook_date AS dates, {metric_cols}
            FROM {{facebook_data}} LEFT JOIN {{instagram_data}} ON facebook_date = instagram_date
        ),
        day_offsets AS (
            SELECT dates AS day, sum(count(*)) OVER (ORDER BY dates) - count(*) AS rows_before
            FROM paired
            GROUP BY dates
        )
        SELECT rows_before + row_number() OVER (PARTITION BY dates ORDER BY {metric_cols}) AS unique_id,
               dates, {metric_cols}, {total_exprs}
        FROM paired JOIN day_offsets ON dates <=> day
    """


def social_fact(facebook: DataFrame, instagram: DataFrame) -> DataFrame:
    """Left join Facebook to Instagram metrics on date, adding totals and a gapless unique_id.

    A total is null if either input is null. Duplicate dates fan out in the join, and IDs shift
    when an earlier date is backfilled.
    """
    return _run_sql(social_fact_sql(), facebook_data=facebook, instagram_data=instagram)


def product_summary_sql() -> str:
    # Aggregate to one row per SKU before the join to avoid skew from best-selling SKUs.
    return f"""
        WITH sales AS (
            SELECT {_NORMALISED_SKU_SQL} AS prod_sku,
                   avg(order_subtotal) AS avg_sales_price,
                   sum(quantity) AS total_prod_quantity,
                   count(DISTINCT order_num) AS orders_with_product,
                   sum(order_total) AS total_prod_revenue,
                   sum(prod_item_discount) AS total_prod_discount,
                   avg(prod_item_discount) AS avg_prod_discount,
                   min(order_date) AS first_order_date,
                   max(order_date) AS last_order_date
            FROM {{order_details}}
            GROUP BY {_NORMALISED_SKU_SQL}
        )
        SELECT prod_sku, prod_retail_price AS retail_price, avg_sales_price, total_prod_quantity,
               orders_with_product, total_prod_revenue, total_prod_discount, avg_prod_discount,
               first_order_date, last_order_date
        FROM sales JOIN {{dim_products}} USING (prod_sku)
    """


def product_summary(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales metrics for each priced SKU across all its order lines.

    Averages are per order line: avg_sales_price is the average subtotal, not a unit price.
    """
    return _run_sql(
        product_summary_sql(), order_details=order_lines, dim_products=products
    )


def customer_totals_sql() -> str:
    return """
        SELECT cust_num,
               sum(order_total) AS cust_total_spend,
               avg(order_total) AS cust_avg_spend_per_order,
               min(order_date) AS first_order_date,
               max(order_date) AS last_order_date,
               count(DISTINCT order_num) AS cust_total_orders
        FROM {order_details}
        WHERE cust_num IS NOT NULL
        GROUP BY cust_num
    """


def customer_totals(order_lines: DataFrame) -> DataFrame:
    """Aggregate order count, spend and order dates by customer.

    Despite its name, cust_avg_spend_per_order is an average per order line.
    """
    return _run_sql(customer_totals_sql(), order_details=order_lines)


def favourite_products_sql() -> str:
    # The dimension has no null SKUs. The null-safe join forces a separate shuffle for it even when
    # it is computed on the fly, which Spark needs to split the skewed partitions of best sellers.
    return f"""
        WITH bought AS (
            SELECT cust_num, {_NORMALISED_SKU_SQL} AS sku, count(*) AS lines
            FROM {{order_details}}
            WHERE cust_num IS NOT NULL
            GROUP BY ALL
        ),
        contest AS (
            SELECT cust_num,
                   min(named_struct('rank', -lines, 'sku', sku))
                       FILTER (WHERE prod_sku IS NOT NULL) AS best,
                   sum(if(prod_sku IS NULL, lines, 0)) AS unknown_lines
            FROM bought LEFT JOIN {{dim_products}} ON sku <=> prod_sku
            GROUP BY cust_num
        )
        SELECT cust_num, if(-best.rank >= unknown_lines, best.sku, NULL) AS cust_top_product
        FROM contest
    """


def favourite_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each customer's top SKU by order line count, breaking ties by smallest SKU.

    Unknown products count as a single candidate. If it has strictly the most lines, the result
    is null.
    """
    return _run_sql(
        favourite_products_sql(), order_details=order_lines, dim_products=products
    )


def customer_summary_sql(
    as_of: datetime | None, bands: Sequence[ValueBand] = VALUE_BANDS
) -> str:
    return f"""
        SELECT cust_num, cust_status, cust_full_name, cust_birth_date, cust_zip,
               cust_total_orders, cust_total_spend, cust_avg_spend_per_order,
               first_order_date, totals.last_order_date, cust_tenure_days,
               {ltv_bucket_sql("cust_total_spend", bands)} AS cust_ltv_bucket,
               {engagement_status_sql("totals.last_order_date", as_of)} AS cust_engagement_status,
               cust_top_product
        FROM {{dim_customers}}
        LEFT JOIN ({customer_totals_sql()}) AS totals USING (cust_num)
        LEFT JOIN ({favourite_products_sql()}) AS favourites USING (cust_num)
    """


def customer_summary(
    customers: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    as_of: datetime | None = None,
    bands: Sequence[ValueBand] = VALUE_BANDS,
) -> DataFrame:
    """Return each customer's profile, spend, LTV bucket, engagement status and top product.

    If `as_of` is omitted, engagement status is evaluated at query time.
    """
    return _run_sql(
        customer_summary_sql(as_of, bands),
        dim_customers=customers,
        order_details=order_lines,
        dim_products=products,
    )


def _case_when_sql(conditions: dict[str, str], default: str) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {sql_string_literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {sql_string_literal(default)} END"


def _run_sql(sql: str, **tables: DataFrame) -> DataFrame:
    return next(iter(tables.values())).sparkSession.sql(sql, **tables)
