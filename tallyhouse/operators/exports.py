"""Incremental updates to stored orders and customers from later exports of the order feed.

An export contains complete orders, and a higher export_no is more recent. Stored lines keep their
source export_no, which is null for lines from the initial load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.customers import line_recency_struct
from tallyhouse.sources.scratch import MaterializedLookup, materialize_lookup

# The upsert key, as SQL expressions. Lines without an order number are grouped by export.
ORDER_KEY = ("order_num", "if(order_num IS NULL, export_no, NULL)")


def winning_lines(stored: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the exported lines that need to be upserted into the table.

    These are the lines from each order's latest export, unless that or a later version is stored,
    plus each export's lines without an order number, unless they are already stored.
    """
    incoming_versions = exports.select(
        "order_num", "export_no", F.col("export_no").alias("offered")
    )
    stored_versions = stored.select(
        "order_num", "export_no", F.col("export_no").alias("held")
    )
    new_versions = (
        incoming_versions.unionByName(stored_versions, allowMissingColumns=True)
        .groupBy(*map(F.expr, ORDER_KEY))
        .agg(F.max("offered").alias("offered"), F.max("held").alias("held"))
        .filter(F.col("held").isNull() | (F.col("offered") > F.col("held")))
        .select(F.col("order_num").alias("won"), "offered")
    )
    join_condition = F.expr("order_num <=> won AND export_no = offered")
    return exports.join(materialize_lookup(new_versions), join_condition, "left_semi")


def deduplicate_exported_orders(orders: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the raw lines of each order's latest version, plus all lines with no order number."""
    latest_lines = winning_lines(exports.limit(0), exports).select(*orders.columns)
    exported_order_nums = materialize_lookup(
        exports.select("order_num").dropna().distinct()
    )
    return orders.join(exported_order_nums, "order_num", "left_anti").unionByName(
        latest_lines
    )


def aggregate_customer_states(lines: DataFrame) -> DataFrame:
    """Aggregate lines into a per-customer state that can be merged with any other batch."""
    line_states = lines.filter(F.col("cust_num").isNotNull()).select(
        "cust_num",
        F.col("order_date").alias("active_since"),
        line_recency_struct("export_no").alias("latest_line"),
        F.col("export_no").isNotNull().alias("is_new"),
        F.col("export_no").alias("last_export_no"),
    )
    return _merge_states(line_states)


def merge_incoming_customer_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged states for only the customers in `incoming`."""
    incoming_lookup = MaterializedLookup(incoming)
    matched_states = stored.join(
        incoming_lookup.for_join, "cust_num", "left_semi"
    ).select(*incoming.columns)
    return _merge_states(matched_states.unionByName(incoming_lookup.rows))


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge states per customer. Using only min and max makes this order-independent and idempotent."""
    return states.groupBy("cust_num").agg(
        F.min("active_since").alias("active_since"),
        F.max("latest_line").alias("latest_line"),
        F.min("is_new").alias("is_new"),
        F.max("last_export_no").alias("last_export_no"),
    )
