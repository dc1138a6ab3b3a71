"""Streaming aggregations over raw rows, for the update output mode.

No watermark is used, because late data must never be dropped. All aggregations are built from
sums, counts and maxima, so results are independent of arrival order and micro-batch size.
"""

from collections.abc import Iterator, Sequence

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import DateRange
from tallyhouse.functions.numbers import money_sum
from tallyhouse.functions.text import normalize_text_key
from tallyhouse.operators.marts import (
    REVENUE_WINDOW,
    VALUE_BANDS,
    ValueBand,
    ltv_bucket_sql,
)
from tallyhouse.operators.revenue import STANDARD_RULES, BankRules, revenue

# Reports have no timestamp. Counters only increase, so the maximum in this order is the latest.
REPORT_ORDER = (
    "total_opens",
    "unique_opens",
    "unique_clicks",
    "successful_deliveries",
    "send_date",
    "email_audience",
)


def daily_revenue(
    bank_df: DataFrame,
    rules: BankRules = STANDARD_RULES,
    date_range: DateRange = REVENUE_WINDOW,
) -> DataFrame:
    """Aggregate transaction count and revenue by day and type. `date_range` bounds state size."""
    return (
        revenue(bank_df, rules)
        .filter(F.col("transaction_date").between(*date_range))
        .groupBy("transaction_date", "revenue_type")
        .agg(
            F.count("*").alias("transactions"),
            money_sum("transaction_amount").alias("total_revenue"),
        )
    )


def customer_value(
    orders_df: DataFrame, bands: Sequence[ValueBand] = VALUE_BANDS
) -> DataFrame:
    """Compute each customer's exact order count, total spend, last order date and LTV bucket.

    Deduplication state is keyed by (customer, order) rather than held in a set per customer, so
    the walk-in account's state is spread across all partitions.
    """
    order_lines_df = orders_df.filter(F.col("cust_num").isNotNull())
    distinct_orders_df = _deduplicate_stream(
        order_lines_df.select("cust_num", "order_num").dropna()
    )
    return (
        order_lines_df.select("cust_num", "order_total", "order_date")
        .unionByName(distinct_orders_df, allowMissingColumns=True)
        .groupBy("cust_num")
        .agg(
            F.count("order_num").alias("cust_total_orders"),
            money_sum("order_total").alias("cust_total_spend"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn(
            "cust_ltv_bucket", F.expr(ltv_bucket_sql("cust_total_spend", bands))
        )
    )


def deduplicate_campaign_reports(campaigns_df: DataFrame) -> DataFrame:
    """Return the latest report and the report count per campaign ID, omitting title and subject."""
    return (
        campaigns_df.filter(F.col("unique_id").isNotNull())
        .groupBy(normalize_text_key("unique_id").alias("unique_id"))
        .agg(
            F.max(F.struct(*REPORT_ORDER)).alias("fullest"),
            F.count("*").alias("reports"),
        )
        .select("unique_id", "fullest.*", "reports")
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication shuffles all its input, so each Arrow batch is deduplicated locally
    first. Otherwise all lines of a very large order would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            grouped = pyarrow.table(batch).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
