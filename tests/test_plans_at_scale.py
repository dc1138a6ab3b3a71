"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import re

import pyarrow.parquet as parquet
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import feeds
from tallyhouse.operators.marts import favourite_products, product_summary
from tallyhouse.operators.orders import dim_products
from tallyhouse.plans.incremental import OrderFacts, ProductSummary
from tallyhouse.queries import customers, gold, marketing, quality, revenue
from tallyhouse.session import configured
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.scratch import (
    BROADCAST_ROWS_SETTING,
    MaterializedLookup,
    materialize_lookup,
    staged,
)
from tallyhouse.sources.tables import KeyedTable
from tests.support import get_query_plan, shown

# Simulate large inputs: disable broadcasts and lower the partition size thresholds to a few KB.
LARGE_SCALE_CONF = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def uses_skew_join(df) -> bool:
    df.toArrow()
    return "skew=true" in get_query_plan(df)


@pytest.fixture
def lopsided(spark):
    """Skewed order lines (a third share one SKU), with enough rows to outweigh shuffle overhead."""
    return spark.range(150_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS cust_num",
        "id AS order_num",
        "if(id % 3 = 0, 'HOT', string(id % 2000)) AS prod_sku",
        "current_date() AS order_date",
        "1 AS prod_retail_price",
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    plan = get_query_plan(gold.gold_revenue_daily(spark, tiny))
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(bank_date,2021-01-01\)", plan
    )
    assert "bank_memo" not in plan
    assert "PushedFilters: [IsNull(order_num)]" in get_query_plan(
        quality.check_order_numbers(spark, tiny)
    )


def test_daily_revenue_shuffles_once_and_evaluates_upper_once(spark, tiny):
    plan = get_query_plan(gold.gold_revenue_daily(spark, tiny), "simple")
    assert plan.count("Exchange") == 1
    assert plan.count("upper(bank_transaction_name") == 1


def test_report_prunes_unused_view_columns(spark, tiny):
    plan = get_query_plan(customers.top_customers(spark, tiny))
    assert "prod_sku" not in plan
    assert "TakeOrderedAndProject" in plan


def test_lookup_table_is_broadcast_only_if_small(spark, lopsided):
    def join_lookup():
        return lopsided.join(
            materialize_lookup(lopsided.groupBy("prod_sku").count()), "prod_sku"
        )

    with configured(spark, LARGE_SCALE_CONF | {BROADCAST_ROWS_SETTING: "2001"}):
        assert "BroadcastHashJoin" in get_query_plan(join_lookup())
    with configured(spark, LARGE_SCALE_CONF | {BROADCAST_ROWS_SETTING: "2000"}):
        assert uses_skew_join(join_lookup())


def test_large_compressible_lookup_is_not_broadcast(spark):
    assert not MaterializedLookup(
        spark.range(200).withColumn("text", F.repeat(F.lit("ab"), 50_000))
    ).is_small


def test_favourite_products_uses_skew_join_for_hot_sku(spark, lopsided):
    with configured(spark, LARGE_SCALE_CONF):
        assert uses_skew_join(favourite_products(lopsided, dim_products(lopsided)))


def test_read_after_upsert_uses_skew_join_for_hot_key(spark, lopsided, tmp_path):
    table = KeyedTable(spark, str(tmp_path), lopsided.schema, ["prod_sku"])
    table.replace(lopsided)
    table.upsert(lopsided.filter("prod_sku < '5'"))
    with configured(spark, LARGE_SCALE_CONF):
        assert uses_skew_join(table.read())


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (gold.gold_customer_summary, "order_details", 4),
        (gold.gold_product_summary, "order_details", 2),
        (customers.spend_by_segment, "order_details", 2),
        (revenue.daily_business_overview, "order_details", 2),
        (marketing.top_campaigns, "email_campaigns", 1),
    ],
)
def test_main_table_scan_count(spark, tiny, query, table, scans):
    """Expected counts include one scan for each dimension computed on the fly."""
    assert get_query_plan(query(spark, tiny)).count(f"{table}.parquet") == scans


def test_top_campaigns_applies_group_limit_before_shuffle(spark, tiny):
    plan = get_query_plan(marketing.top_campaigns(spark, tiny), "simple")
    assert re.search(r"WindowGroupLimit.*Partial", plan.partition("Exchange")[2])


def test_feed_regex_runs_once_and_downstream_reads_are_pruned(spark, tiny):
    validated_df = feeds.validate_lines(
        read_input(spark, tiny, "feed_lines"), ["facebook_data"]
    )
    plan = get_query_plan(validated_df, "simple")
    assert (
        plan.count("FileScan"),
        plan.count("regexp_extract("),
        plan.count("RLIKE"),
    ) == (1, 1, 0)
    with staged(validated_df, feeds.PARTITION_COLUMNS) as staged_df:
        parse_plan = get_query_plan(feeds.parse_valid_lines(staged_df, "facebook_data"))
        assert (
            re.search("PartitionFilters:.*facebook_data.*fit", parse_plan)
            and "regexp" not in parse_plan
        )
        assert "line_text" not in get_query_plan(feeds.build_file_report(staged_df))


def test_applying_export_does_not_read_or_shuffle_unchanged_key_ranges(
    spark, tiny, tmp_path
):
    orders = read_input(spark, tiny, "order_details").dropna(subset="order_num")
    [max_order_num] = orders.agg(F.max("order_num")).first()
    update_df = (
        orders.filter(F.col("order_num") == max_order_num)
        .limit(1)
        .withColumn("prod_sku", F.lit("NEW"))
    )
    summary = ProductSummary(spark, str(tmp_path), min_range=100)
    summary.start(orders)

    # Corrupt the files of all other key ranges while the export is applied, so reading them fails.
    files = tmp_path.glob("*/order_details/table/*/key_range=*/*.parquet")
    backups = {
        file: file.read_bytes()
        for file in files
        if max_order_num not in read_order_numbers(file)
    }
    assert len(backups) > 3
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    with configured(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "2"}):
        summary.apply(update_df.withColumn("export_no", F.lit(1)))
        for file, content in backups.items():
            file.write_bytes(content)
        order_lines = OrderFacts(spark, str(tmp_path / "product_summary")).read()
        unchanged_plan, changed_plan = re.split(
            r"\n   [:+]- ", get_query_plan(order_lines, "simple")
        )[1:3]
    assert "Exchange" not in unchanged_plan and "Exchange" in changed_plan
    assert shown(summary.read()) == shown(
        product_summary(order_lines, dim_products(order_lines))
    )


def read_order_numbers(file) -> list[int]:
    return parquet.ParquetFile(file).read(["order_num"])["order_num"].to_pylist()
