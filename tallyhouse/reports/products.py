"""Best sellers and stale products, from the product summary."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import within_months
from tallyhouse.operators.ranking import get_top_k


def top_products(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` SKUs by total sales."""
    products_with_sales = summary.filter(
        F.col("total_prod_revenue").isNotNull()
    ).select("prod_sku", "total_prod_revenue", "total_prod_quantity", "avg_sales_price")
    return get_top_k(
        products_with_sales,
        k,
        [F.desc("total_prod_revenue"), F.asc("prod_sku")],
        "sales_rank",
    )


def inventory_status(
    summary: DataFrame, as_of: datetime, lookback_months: int = 6
) -> DataFrame:
    """Mark SKUs Active if ordered within `lookback_months`, else Stale. No feed has stock levels."""
    has_recent_sale = within_months("last_order_date", lookback_months, as_of)
    return summary.select(
        "prod_sku",
        "last_order_date",
        F.datediff(F.lit(as_of.date()), "last_order_date").alias("days_since_sale"),
        F.when(has_recent_sale, "Active").otherwise("Stale").alias("inventory_status"),
    )
