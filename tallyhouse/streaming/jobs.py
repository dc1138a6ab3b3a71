"""Streaming table definitions, each updated incrementally from a stream of typed raw rows."""

from pyspark.sql import DataFrame

from tallyhouse.operators.orders import get_latest_prices
from tallyhouse.streaming import aggregates
from tallyhouse.streaming.live_table import StreamingTable

# State bounded by a date range needs only a few shuffle partitions, regardless of cluster size.
BOUNDED_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

# State that grows with business volume is stored in RocksDB to keep it off the JVM heap.
UNBOUNDED_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def live_revenue_daily(bank: DataFrame, root: str) -> StreamingTable:
    key = ["transaction_date", "revenue_type"]
    return StreamingTable(aggregates.daily_revenue(bank), root, key, BOUNDED_STATE_CONF)


def live_product_prices(orders: DataFrame, root: str) -> StreamingTable:
    return StreamingTable(
        get_latest_prices(orders), root, ["prod_sku"], UNBOUNDED_STATE_CONF
    )


def live_customer_value(orders: DataFrame, root: str) -> StreamingTable:
    return StreamingTable(
        aggregates.customer_value(orders), root, ["cust_num"], UNBOUNDED_STATE_CONF
    )


def live_campaigns(campaigns: DataFrame, root: str) -> StreamingTable:
    return StreamingTable(
        aggregates.deduplicate_campaign_reports(campaigns),
        root,
        ["unique_id"],
        UNBOUNDED_STATE_CONF,
    )
