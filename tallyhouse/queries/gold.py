"""Build the gold reporting views, either standalone or as the final stage of a load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.exports import deduplicate_exported_orders
from tallyhouse.plans.gold import VIEW_SOURCES, publish_gold
from tallyhouse.plans.refresh import compute_control_totals, refresh_warehouse
from tallyhouse.plans.reporting import refresh_report, read_report_manifest
from tallyhouse.plans.silver import load_calendar, load_silver, build_table_specs
from tallyhouse.plans.star import SalesStar
from tallyhouse.queries.layers import Layers, scratch_batch, create_scratch_warehouse
from tallyhouse.queries.settings import as_of
from tallyhouse.sources.deliveries import read_event_list
from tallyhouse.sources.inputs import read_input, read_raw_tables
from tallyhouse.sources.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from tallyhouse.sources.scratch import new_scratch_path

# Amount column used for the control total of each table and view, or None if it has none.
CONTROL_COLUMNS_BY_LAYER = {
    "bronze": dict.fromkeys(BRONZE_SCHEMAS)
    | {"bank_transactions": "bank_amount", "order_details": "order_total"},
    "silver": dict.fromkeys(SILVER_SCHEMAS)
    | {"revenue": "transaction_amount", "order_details": "order_total"},
    "gold": {
        "vw_revenue_daily": "total_revenue",
        "fact_sm_data": None,
        "vw_prod_summary": "total_prod_revenue",
        "vw_cust_summary": "cust_total_spend",
    },
}


def warehouse_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full warehouse from CSV and return row counts and amount totals per table and view."""
    warehouse = create_scratch_warehouse(spark)
    refresh_warehouse(sf_dir, warehouse, as_of(spark))
    totals_dfs = [
        compute_control_totals(warehouse, layer, columns)
        for layer, columns in CONTROL_COLUMNS_BY_LAYER.items()
    ]
    return reduce(DataFrame.unionByName, totals_dfs).withColumnRenamed(
        "control_total", "amount_total"
    )


def gold_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the silver tables, publish the four views and query each by name for its control totals."""
    raw_tables = read_raw_tables(
        spark, sf_dir, {build_table_specs()[table].feed for table in VIEW_SOURCES}
    )
    with scratch_batch(spark) as batch:
        load_silver(batch, raw_tables, VIEW_SOURCES)
        publish_gold(batch, as_of(spark))
    control_columns = CONTROL_COLUMNS_BY_LAYER["gold"] | {"fact_sm_data": "total_reach"}
    totals_df = compute_control_totals(batch.warehouse, "gold", control_columns)
    return totals_df.drop("layer").withColumnRenamed("table_name", "view_name")


def report_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the silver layer, write the seventeen report datasets, and return their manifest."""
    with scratch_batch(spark) as batch:
        load_silver(batch, read_raw_tables(spark, sf_dir))
        load_calendar(batch, read_event_list(spark, sf_dir))
    output_dir = new_scratch_path(spark, "report")
    refresh_report(batch.warehouse, output_dir, as_of(spark))
    return read_report_manifest(spark, output_dir)


def gold_sales_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the sales star schema, reload with exports applied, and return facts joined to dimensions."""
    orders_df, exports_df = (
        read_input(spark, sf_dir, name) for name in ("order_details", "order_exports")
    )
    star = SalesStar(spark, new_scratch_path(spark, "star"))
    star.load(orders_df)
    star.load(deduplicate_exported_orders(orders_df, exports_df))
    return star.read().select(
        *(
            "order_num",
            "order_date",
            "customer_key",
            "product_key",
            "quantity",
            "order_total",
        ),
        *("cust_num", "cust_status", "prod_sku", "prod_retail_price"),
    )


def gold_revenue_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue by day and type, registered as the temp view vw_revenue_daily."""
    return _register_temp_view(
        Layers(spark, sf_dir).revenue_daily(), "vw_revenue_daily"
    )


def gold_social_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both social channels' metrics per Facebook date, registered as the temp view fact_sm_data."""
    return _register_temp_view(Layers(spark, sf_dir).social_fact(), "fact_sm_data")


def gold_product_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales metrics per priced SKU, registered as the temp view vw_prod_summary."""
    return _register_temp_view(
        Layers(spark, sf_dir).product_summary(), "vw_prod_summary"
    )


def gold_customer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return profile, spend and status per customer, registered as the temp view vw_cust_summary."""
    return _register_temp_view(
        Layers(spark, sf_dir).customer_summary(), "vw_cust_summary"
    )


def _register_temp_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
