"""Publish the reporting views in the catalog."""

from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from tallyhouse.functions.dates import DateRange, utc_now
from tallyhouse.operators import marts
from tallyhouse.plans.batch import Batch, Step
from tallyhouse.sources.journal import JsonLinesLog
from tallyhouse.sources.schemas import (
    LAYER_SCHEMAS,
    TIMESTAMP_NTZ,
    STRING,
    build_schema,
)
from tallyhouse.sources.warehouse import Warehouse

# The silver tables that the views read.
VIEW_SOURCES = (
    "order_details",
    "dim_customers",
    "dim_products",
    "revenue",
    "facebook_data",
    "instagram_data",
)


def publish_gold(
    batch: Batch,
    as_of: datetime | None = None,
    revenue_window: DateRange = marts.REVENUE_WINDOW,
) -> None:
    """Create or replace the four views of the gold layer.

    The views are not materialized and reference silver tables by name, so they reflect later loads.
    If `as_of` is omitted, customer engagement status is evaluated at query time.
    """
    warehouse = batch.warehouse
    warehouse.create("silver", VIEW_SOURCES)
    warehouse.create("gold")
    views = {
        "vw_revenue_daily": marts.revenue_daily_sql(revenue_window),
        "fact_sm_data": marts.social_fact_sql(),
        "vw_prod_summary": marts.product_summary_sql(),
        "vw_cust_summary": marts.customer_summary_sql(as_of),
    }

    def publish_view(view: str) -> None:
        sql = views[view]
        batch.await_turn()
        _create_view(warehouse, view, sql)
        _get_view_definitions_log(warehouse).append(
            {"view": view, "sql": sql, "published_at": utc_now()}
        )

    batch.run(
        [
            Step("gold", view, partial(publish_view, view), durable=False)
            for view in views
        ]
    )


def attach_catalog(warehouse: Warehouse) -> None:
    """Register the tables and the latest published views in the session's catalog.

    Only needed when the catalog doesn't persist across sessions, e.g. without a metastore.
    """
    if not warehouse.folder.names():
        raise FileNotFoundError(f"there is no warehouse at {warehouse.folder.path}")
    for layer in LAYER_SCHEMAS:
        warehouse.create(layer)
    latest_definitions = (
        _get_view_definitions_log(warehouse)
        .read()
        .groupBy("view")
        .agg(F.max_by("sql", "published_at"))
    )
    for view, sql in latest_definitions.collect():
        _create_view(warehouse, view, sql)


def _create_view(warehouse: Warehouse, view: str, sql: str) -> None:
    query = sql.format(
        **{table: warehouse.name("silver", table) for table in VIEW_SOURCES}
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.name('gold', view)} AS {query}"
    )


def _get_view_definitions_log(warehouse: Warehouse) -> JsonLinesLog:
    schema = build_schema(view=STRING, sql=STRING, published_at=TIMESTAMP_NTZ)
    return JsonLinesLog(warehouse.spark, warehouse.folder / "gold/definitions", schema)
