"""Reconcile raw tables with the reports to identify excluded and double-counted amounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import DateRange, month_start
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero
from tallyhouse.operators.marts import REVENUE_WINDOW
from tallyhouse.operators.orders import has_usable_price, normalised_sku
from tallyhouse.operators.revenue import (
    CARD_CHANNEL,
    CASH_INJECTION,
    STANDARD_RULES,
    BankRules,
    label_bank_lines,
)


def reconcile_raw_lines(
    transactions: DataFrame,
    orders: DataFrame,
    rules: BankRules = STANDARD_RULES,
    date_range: DateRange = REVENUE_WINDOW,
) -> DataFrame:
    """Summarize raw line counts and amounts per view by outcome: reported or exclusion reason."""
    bank_outcome = (
        F.when(F.col("bank_amount").isNull(), "no_amount")
        .when(F.col("transaction_type") == CASH_INJECTION, "cash_injection")
        .when(F.col("bank_date").between(*date_range), "reported")
        .otherwise("outside_window")
    )
    bank_lines = label_bank_lines(transactions, rules).select(
        F.lit("vw_revenue_daily").alias("view_name"),
        bank_outcome.alias("outcome"),
        F.lit(1).alias("lines"),
        F.col("bank_amount").alias("amount"),
    )

    # Pre-aggregate to at most two rows per SKU so one scan serves both order views.
    sku_totals = (
        orders.groupBy(normalised_sku(), F.isnull("cust_num").alias("anonymous"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("order_total").alias("amount"),
            F.bool_or(has_usable_price()).alias("priced"),
        )
        .withColumn("priced", F.bool_or("priced").over(Window.partitionBy("prod_sku")))
    )
    product_outcome = (
        F.when(F.col("prod_sku").isNull(), "no_sku")
        .when(F.col("priced"), "reported")
        .otherwise("unpriced")
    )
    outcomes = {
        "vw_prod_summary": product_outcome,
        "vw_cust_summary": F.when(F.col("anonymous"), "no_customer").otherwise(
            "reported"
        ),
    }
    order_lines = sku_totals.withColumns(outcomes).unpivot(
        ["lines", "amount"], list(outcomes), "view_name", "outcome"
    )

    return (
        bank_lines.unionByName(order_lines)
        .groupBy("view_name", "outcome")
        .agg(
            F.sum("lines").alias("line_count"),
            money_sum_or_zero("amount").alias("amount"),
        )
    )


def cash_injections(
    transactions: DataFrame, rules: BankRules = STANDARD_RULES
) -> DataFrame:
    """Split monthly bank transaction totals into owner cash injections and revenue."""
    is_injection = F.col("transaction_type") == CASH_INJECTION

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        amount = money_sum_or_zero(F.when(condition, F.col("bank_amount")))
        return [
            F.count_if(condition).alias(f"{prefix}_lines"),
            amount.alias(f"{prefix}_amount"),
        ]

    return (
        label_bank_lines(transactions.filter(F.col("bank_amount").isNotNull()), rules)
        .groupBy(month_start("bank_date").alias("month_start"))
        .agg(
            *build_aggregates("injection", is_injection),
            *build_aggregates("revenue", ~is_injection),
        )
    )


def reconcile_card_deposits(
    order_lines: DataFrame, revenue: DataFrame, channel: str = CARD_CHANNEL
) -> DataFrame:
    """Compare monthly order sales with bank deposits from the order platform's `channel`."""
    sales = order_lines.select(F.col("order_date").alias("day"), "order_total")
    deposits = revenue.filter(F.col("retail_revenue_source") == channel).select(
        F.col("transaction_date").alias("day"), "transaction_amount"
    )
    monthly_totals = (
        sales.unionByName(deposits, allowMissingColumns=True)
        .filter(F.col("day").isNotNull())
        .groupBy(month_start("day").alias("month_start"))
        .agg(
            money_sum_or_zero("order_total").alias("order_sales"),
            money_sum_or_zero("transaction_amount").alias("deposits"),
        )
    )
    difference = F.col("deposits") - F.col("order_sales")
    running_difference = F.sum(difference).over(Window.orderBy("month_start"))
    return monthly_totals.withColumns(
        {
            "difference": difference.cast(MONEY_TOTAL_TYPE),
            "running_difference": running_difference.cast(MONEY_TOTAL_TYPE),
        }
    )


def duplicate_line_impact(orders: DataFrame) -> DataFrame:
    """Return the monthly line count and sales attributable to exact duplicate raw order lines."""
    occurrences = F.col("count")
    return (
        orders.groupBy(*orders.columns)
        .count()
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            F.sum(occurrences).alias("line_count"),
            money_sum_or_zero(F.col("order_total") * occurrences).alias("order_sales"),
            F.sum(occurrences - 1).alias("surplus_lines"),
            money_sum_or_zero(F.col("order_total") * (occurrences - 1)).alias(
                "surplus_sales"
            ),
        )
    )
