"""Customer lifecycle reports: cohort retention, status migration and RFM scores.

Window functions run over one row per customer and month, so the month count bounds partition size.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_month_index, from_month_index
from tallyhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_or_zero,
    money_sum_or_zero,
    safe_divide,
)
from tallyhouse.operators.marts import DORMANT, ENGAGEMENT_MONTHS, customer_totals
from tallyhouse.operators.ranking import with_preceding_count
from tallyhouse.sources.scratch import checkpoint

NEW = "New"


def cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first order month."""
    customer_months = (
        order_lines.dropna(subset=["cust_num", "order_date"])
        .groupBy("cust_num", to_month_index("order_date").alias("month"))
        .agg(F.sum("order_total").alias("spend"))
    )
    cohort = F.col("cohort")
    active_count = F.col("active_customers")
    cohort_activity = (
        customer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("cust_num"))
        )
        .groupBy(cohort, (F.col("month") - cohort).alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum_or_zero("spend").alias("spend"),
        )
    )
    # Every cohort member is active in the first month, so the max active count is the cohort size.
    return cohort_activity.withColumn(
        "cohort_size", F.max(active_count).over(Window.partitionBy(cohort))
    ).select(
        from_month_index(cohort).alias("cohort_month"),
        "months_since",
        "cohort_size",
        active_count,
        safe_divide(active_count, "cohort_size").alias("retention_rate"),
        "spend",
    )


def status_migration(
    order_lines: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers by current and prior-month engagement status at the start of each month."""
    first_index = to_month_index(F.lit(first_month))
    last_index = to_month_index(F.lit(last_month))
    month = F.col("month")
    snapshot = F.col("snapshot")
    customer_window = Window.partitionBy("cust_num").orderBy(month)
    # An order month remains the customer's latest for all snapshots through their next order month.
    # Aggregate customers with identical intervals before exploding the intervals into snapshots.
    intervals = (
        order_lines.dropna(subset=["cust_num", "order_date"])
        .select("cust_num", to_month_index("order_date").alias("month"))
        .distinct()
        .select(
            month,
            F.lag(month).over(customer_window).alias("month_before"),
            F.least(F.lead(month).over(customer_window), last_index).alias("until"),
        )
        .groupBy("month_before", month, "until")
        .count()
    )
    first_snapshot = F.greatest(month + 1, first_index)
    prior_last_order_month = F.when(snapshot - 1 > month, month).otherwise(
        F.col("month_before")
    )
    return (
        intervals.filter(first_snapshot <= F.col("until"))
        .withColumn("snapshot", F.explode(F.sequence(first_snapshot, F.col("until"))))
        .groupBy(
            from_month_index(snapshot).alias("snapshot_date"),
            _engagement_status(snapshot - 1 - prior_last_order_month).alias(
                "previous_status"
            ),
            _engagement_status(snapshot - month).alias("status"),
        )
        .agg(F.sum("count").alias("customers"))
    )


def customer_activity(order_lines: DataFrame) -> DataFrame:
    """Return last order date, order count and total spend for each customer with a dated order."""
    return (
        customer_totals(order_lines)
        .filter(F.col("last_order_date").isNotNull())
        .select(
            "cust_num",
            "last_order_date",
            F.col("cust_total_orders").alias("order_count"),
            money_or_zero("cust_total_spend").alias("total_spend"),
        )
    )


def rfm_scores(order_lines: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and spend from 1 to `num_buckets` by exact percentile rank.

    Only distinct values are ranked, by the fraction of customers with a lower value. This yields a
    lower bound for each score, and customers are scored against those thresholds without a join.
    """
    customers = checkpoint(customer_activity(order_lines))
    customer_count = max(customers.count(), 1)
    measures = {
        "recency_score": F.unix_date("last_order_date"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("total_spend"),
    }
    values = F.array(*(measure.cast(MONEY_TOTAL_TYPE) for measure in measures.values()))
    value_counts = customers.select(F.posexplode(values).alias("measure", "value"))
    value_counts = checkpoint(value_counts.groupBy("measure", "value").count())
    # Every measure counts all customers, so the modulo removes the counts of preceding measures.
    score = F.expr(
        f"1 + {num_buckets:d} * (before % {customer_count:d}) DIV {customer_count:d}"
    )
    thresholds = (
        with_preceding_count(
            value_counts, ["measure", "value"], "before", weight="count"
        )
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def assign_score(index: int, measure: Column) -> Column:
        score_cases = [
            F.when(measure >= row.lowest, row.score)
            for row in thresholds
            if row.measure == index
        ]
        return reduce(F.greatest, score_cases, F.lit(1))

    return customers.withColumns(
        {
            name: assign_score(index, measure)
            for index, (name, measure) in enumerate(measures.items())
        }
    )


def _engagement_status(months_since_order: Column) -> Column:
    """Map months since the last order to a month-start status. Null (no order yet) maps to New."""
    status_cases = [
        F.when(months_since_order <= months, status)
        for status, months in ENGAGEMENT_MONTHS.items()
    ]
    return F.coalesce(
        F.when(months_since_order.isNull(), NEW), *status_cases, F.lit(DORMANT)
    )
