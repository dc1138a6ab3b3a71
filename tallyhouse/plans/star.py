"""A sales star schema whose facts reference customers and products by stable surrogate keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.customers import dim_customers
from tallyhouse.operators.hot_keys import SkewJoinTable
from tallyhouse.operators.orders import dim_products, order_lines, normalised_sku
from tallyhouse.operators.ranking import with_preceding_count
from tallyhouse.sources.schemas import (
    CLEANED_SCHEMAS,
    LONG,
    STRING,
    get_column_types,
    build_schema,
)
from tallyhouse.sources.scratch import spill
from tallyhouse.sources.tables import Table

# Surrogate key of the unknown member, used when the customer or SKU is missing.
UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a surrogate key column (`key`) and a natural key column (`natural`)."""

    table: Table
    key: str
    natural: str

    def load(self, members: DataFrame) -> DataFrame:
        """Upsert `members`, assigning new ones sequential surrogate keys after the current maximum.

        Existing members missing from the input are retained, so keys are never reused.
        Returns each member's order line `count`, materialized to avoid rescanning the lines.
        """
        existing = self.table.read()
        key = self.key
        natural_key = self.natural
        [max_key] = existing.agg(F.coalesce(F.max(key), F.lit(UNKNOWN_KEY))).first()
        members = spill(
            members.join(existing.select(natural_key, key), natural_key, "left")
        )
        incoming = members.drop("count")
        new_members = with_preceding_count(
            incoming.filter(F.isnull(key)), [natural_key], "place"
        )
        merged = self.table.spark.range(
            UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
        ).toDF(key)
        for df in (
            existing.filter(F.col(key) != UNKNOWN_KEY).join(
                members, natural_key, "anti"
            ),
            incoming.filter(F.isnotnull(key)),
            new_members.withColumn(key, F.col("place") + max_key + 1),
        ):
            merged = merged.unionByName(df, allowMissingColumns=True)
        self.table.replace(merged)
        return members.select(natural_key, "count")

    def add_keys(self, lines: DataFrame, key_counts: DataFrame) -> DataFrame:
        """Add surrogate keys to `lines`, using `key_counts` (lines per member) to mitigate skew."""
        key_lookup = (
            self.table.read()
            .select(self.natural, self.key)
            .join(key_counts, self.natural)
        )
        joined = SkewJoinTable(key_lookup, self.natural, load="count").join_to(
            lines, _row_struct(lines), "left"
        )
        return joined.drop("count").fillna(UNKNOWN_KEY, [self.key])

    def add_details(
        self, facts: DataFrame, key_counts: DataFrame, *attributes: str
    ) -> DataFrame:
        """Enrich `facts` with the natural key and the given dimension attributes.

        `key_counts` (facts per key) is only used to mitigate skew, so it may be stale or empty.
        """
        members = self.table.read().select(self.key, self.natural, *attributes)
        lookup = SkewJoinTable(
            members.join(key_counts, self.key, "left"), self.key, load="count"
        )
        return lookup.join_to(facts, _row_struct(facts)).drop("count")

    def require_one_member_each(self, key_counts: DataFrame) -> None:
        unique_keys = (
            self.table.read().groupBy(self.key).count().filter(F.col("count") == 1)
        )
        invalid_keys = key_counts.select(self.key).join(unique_keys, self.key, "anti")
        # With orderBy, `first` runs a single job; otherwise it launches jobs until it finds a row.
        if invalid_row := invalid_keys.orderBy(self.key).first():
            raise ValueError(
                f"{self.key} {invalid_row[0]} does not find exactly one member"
            )


class SalesStar:
    """The sales fact table and its two dimensions, stored under one root.

    Dimensions never lose members and are committed first, so referential integrity holds even if a
    load fails partway, and reloading the same lines is idempotent. The `key_uses` table stores the
    fact count per key, computed while the load validates the facts.
    """

    def __init__(self, spark: SparkSession, root: str):
        def build_dimension(name: str, key: str, natural_key: str) -> Dimension:
            schema = build_schema(
                **{key: LONG}, **get_column_types(CLEANED_SCHEMAS[name])
            )
            return Dimension(Table(spark, f"{root}/{name}", schema), key, natural_key)

        self.customers = build_dimension("dim_customers", "customer_key", "cust_num")
        self.products = build_dimension("dim_products", "product_key", "prod_sku")
        measures = get_column_types(CLEANED_SCHEMAS["order_details"])
        del measures["cust_num"], measures["prod_sku"]
        fact_schema = build_schema(customer_key=LONG, product_key=LONG, **measures)
        self.facts = Table(spark, f"{root}/fact_sales", fact_schema)
        key_counts_schema = build_schema(key_name=STRING, key=LONG, count=LONG)
        self.key_uses = Table(spark, f"{root}/key_uses", key_counts_schema)

    def load(self, orders: DataFrame) -> int:
        """Upsert the dimensions from raw order lines, then overwrite the facts with those lines."""
        lines = order_lines(orders).withColumn("prod_sku", normalised_sku())
        customer_counts = self.customers.load(dim_customers(orders, count=F.count("*")))
        product_counts = self.products.load(
            dim_products(orders, keep_unpriced=True, count=F.count("*"))
        )
        facts = self.products.add_keys(
            self.customers.add_keys(lines, customer_counts), product_counts
        )
        return self.facts.replace(facts, verify=self._require_members)

    def read(self) -> DataFrame:
        """Return the facts joined with customer number and status, and product SKU and price."""
        facts = self.facts.read()
        facts = self.customers.add_details(
            facts, self._uses_of(self.customers), "cust_status"
        )
        return self.products.add_details(
            facts, self._uses_of(self.products), "prod_retail_price"
        )

    def _require_members(self, facts: DataFrame) -> None:
        """Count both foreign keys of the written facts in one pass and check referential integrity."""
        foreign_keys = facts.unpivot(
            [], [self.customers.key, self.products.key], "key_name", "key"
        )
        self.key_uses.replace(foreign_keys.groupBy("key_name", "key").count())
        for dimension in (self.customers, self.products):
            dimension.require_one_member_each(self._uses_of(dimension))

    def _uses_of(self, dimension: Dimension) -> DataFrame:
        key_counts = self.key_uses.read().filter(F.col("key_name") == dimension.key)
        return key_counts.select(F.col("key").alias(dimension.key), "count")


def _row_struct(df: DataFrame) -> Column:
    return F.struct(*df.columns)
