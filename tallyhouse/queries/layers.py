"""Table access and scratch storage helpers for the built-in queries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import calendar, marketing, marts
from tallyhouse.plans.batch import Batch, open_batch
from tallyhouse.plans.silver import build_table_specs
from tallyhouse.queries.settings import as_of
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import FEED_SCHEMAS, LOAD_TIME
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.warehouse import Warehouse


class Layers:
    """Exposes bronze, silver and gold tables as lazy DataFrames.

    If `folder` is a warehouse root, its persisted tables are read, and reading a table that was
    never loaded raises an error. Otherwise `folder` is treated as a directory of input tables, and
    the silver tables are derived from them on the fly.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._warehouse = Warehouse(spark, folder)
        self._is_stored = self._warehouse.folder.has("silver")

    def raw(self, name: str) -> DataFrame:
        if self._is_stored and name in FEED_SCHEMAS:
            return self._warehouse.read_loaded("bronze", name)
        return read_input(self.spark, self.folder, name)

    def raw_feeds(self) -> dict[str, DataFrame]:
        return {feed: self.raw(feed) for feed in FEED_SCHEMAS}

    def silver(self, table: str) -> DataFrame:
        if self._is_stored:
            return self._warehouse.read_loaded("silver", table).drop(LOAD_TIME)
        feed, transform = build_table_specs()[table]
        return transform(self.raw(feed))

    def social_days(self) -> DataFrame:
        return marketing.social_days(
            self.silver("facebook_data"), self.silver("instagram_data")
        )

    def dim_date(self) -> DataFrame:
        if self._is_stored:
            return self.silver("dim_date")
        return calendar.dim_date(
            calendar.parse_event_calendar(self.raw("special_events_calendar"))
        )

    def revenue_daily(self) -> DataFrame:
        return marts.revenue_daily(self.silver("revenue"))

    def social_fact(self) -> DataFrame:
        return marts.social_fact(
            self.silver("facebook_data"), self.silver("instagram_data")
        )

    def product_summary(self) -> DataFrame:
        return marts.product_summary(
            self.silver("order_details"), self.silver("dim_products")
        )

    def customer_summary(self) -> DataFrame:
        tables = map(self.silver, ("dim_customers", "order_details", "dim_products"))
        return marts.customer_summary(*tables, as_of(self.spark))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with a unique directory and catalog name prefix."""
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), f"w{uuid.uuid4().hex[:12]}_"
    )


@contextmanager
def scratch_batch(spark: SparkSession) -> Iterator[Batch]:
    with open_batch(create_scratch_warehouse(spark)) as batch:
        yield batch
