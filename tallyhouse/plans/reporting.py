"""Refresh the business report's datasets from a single load so that all pages are consistent."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.operators import marts
from tallyhouse.operators.marketing import social_days
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.silver import build_table_specs
from tallyhouse.reports import customers, marketing, products, revenue
from tallyhouse.sources.schemas import LOAD_TIME
from tallyhouse.sources.scratch import spill
from tallyhouse.sources.versions import VersionStore
from tallyhouse.sources.warehouse import Warehouse

# Each page's datasets, mapped to the control total column used to check completeness.
REPORT_PAGES = {
    "revenue_detail": {
        "revenue_trend": "total_revenue",
        "revenue_year_over_year": "total_revenue",
        "special_event_revenue": "total_revenue",
        "lifetime_revenue_totals": "total_revenue",
    },
    "customer_insight": {
        "spend_by_age_band": "total_spend",
        "spend_by_segment": "total_spend",
        "spend_by_tenure_band": "total_spend",
        "top_customers": "cust_total_spend",
        "customer_retention_flags": "cust_total_orders",
    },
    "customer_map": {"top_cities": "order_count"},
    "social_media": {"social_engagement_trend": "reach"},
    "email_marketing": {
        "campaign_performance": "successful_deliveries",
        "top_campaigns": "successful_deliveries",
        "audience_trend": "deliveries",
    },
    "product_metrics": {
        "gold_product_summary": "total_prod_revenue",
        "top_products": "total_prod_revenue",
        "product_inventory_status": "days_since_sale",
    },
}


def refresh_report(warehouse: Warehouse, target: str, as_of: datetime) -> str:
    """Write all report datasets to a new directory under `target` and return its path.

    The silver tables must come from the same load. They are pinned to their current versions, so a
    concurrent load does not affect the report. The new directory supersedes the previous refresh
    only after all writes complete.
    """
    spark = warehouse.spark
    tables = [*build_table_specs(), "dim_date"]
    silver = {name: warehouse.read_loaded("silver", name) for name in tables}
    load_times = reduce(
        DataFrame.union,
        (silver[n].select(LOAD_TIME).limit(1) for n in build_table_specs()),
    )
    if len(set(load_times.collect())) > 1:
        raise ValueError(
            "the silver tables come from different loads; finish or repeat the last"
        )
    datasets = _build_datasets(
        {name: df.drop(LOAD_TIME) for name, df in silver.items()}, as_of
    )
    with VersionStore(spark, target).draft() as draft:
        paths = {name: f"{draft.path}/{name}" for name in datasets}
        run_in_parallel(
            spark, lambda name: datasets[name].write.parquet(paths[name]), paths
        )
    return draft.path


def read_report_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Return each dataset's page, row count and control total for the latest complete refresh."""
    version_path = VersionStore(spark, target).latest()
    entries = [
        (page, *entry)
        for page, datasets in REPORT_PAGES.items()
        for entry in datasets.items()
    ]

    def summarize_dataset(entry: tuple[str, str, str]) -> DataFrame:
        page, name, column = entry
        return spark.read.parquet(f"{version_path}/{name}").select(
            F.lit(page).alias("page"),
            F.lit(name).alias("data_set"),
            F.count("*").alias("row_count"),
            F.sum(column).cast(MONEY_TOTAL_TYPE).alias("control_total"),
        )

    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, summarize_dataset, entries)
    )


def _build_datasets(
    silver: Mapping[str, DataFrame], as_of: datetime
) -> dict[str, DataFrame]:
    lines, revenue_df, campaigns = (
        silver[n] for n in ("order_details", "revenue", "email_campaigns")
    )
    # Materialize DataFrames shared by several pages so they are computed only once.
    shared_dfs = [
        revenue.revenue_trend(revenue_df),
        marts.customer_summary(
            silver["dim_customers"], lines, silver["dim_products"], as_of
        ),
        marts.product_summary(lines, silver["dim_products"]),
    ]
    trend, customer_summary, product_summary = run_in_parallel(
        lines.sparkSession, spill, shared_dfs
    )
    performance = marketing.campaign_performance(campaigns)
    social = social_days(silver["facebook_data"], silver["instagram_data"])
    return {
        "revenue_trend": trend,
        "revenue_year_over_year": revenue.year_over_year(trend),
        "special_event_revenue": revenue.event_revenue(revenue_df, silver["dim_date"]),
        "lifetime_revenue_totals": revenue.lifetime_totals(revenue_df),
        "spend_by_age_band": customers.spend_by_age(customer_summary, as_of.date()),
        "spend_by_segment": customers.spend_by_segment(customer_summary),
        "spend_by_tenure_band": customers.spend_by_tenure(customer_summary),
        "top_customers": customers.top_customers(customer_summary),
        "customer_retention_flags": customers.compute_retention_flags(
            customer_summary, as_of
        ),
        "top_cities": customers.top_cities(silver["dim_customers"], lines),
        "social_engagement_trend": marketing.social_engagement(social),
        "campaign_performance": performance,
        "top_campaigns": marketing.top_campaigns(performance),
        "audience_trend": marketing.audience_trend(campaigns),
        "gold_product_summary": product_summary,
        "top_products": products.top_products(product_summary),
        "product_inventory_status": products.inventory_status(product_summary, as_of),
    }
