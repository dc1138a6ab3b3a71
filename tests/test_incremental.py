"""Tests for incremental tables, including out-of-order exports and recovery from interruptions."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.marts import product_summary
from tallyhouse.operators.orders import dim_products
from tallyhouse.plans.incremental import CustomerDimension, OrderFacts, ProductSummary
from tallyhouse.queries.specs import render_spec_sql
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.journal import JsonLinesLog
from tests.support import assert_matches_sql, make_table_from_tuples, shown

LINE_COLUMNS = "order_num order_date prod_sku prod_retail_price order_total"


def stop(*_):
    raise InterruptedError("made-up stop")


@pytest.mark.parametrize(
    ("kind", "spec"),
    [
        (OrderFacts, "merge_order_exports"),
        (CustomerDimension, "upsert_dim_customers"),
        (ProductSummary, "refresh_product_summary"),
    ],
)
def test_apply_is_order_independent_idempotent_and_resumable(
    spark, tiny, tmp_path, monkeypatch, kind, spec
):
    orders, exports = (
        read_input(spark, tiny, name) for name in ("order_details", "order_exports")
    )
    initial = kind(spark, str(tmp_path))
    initial.start(orders)
    assert initial.apply(exports.filter("export_no > 9")) == [10, 11, 12, 13, 14]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JsonLinesLog, "append", stop)
        initial.apply(exports.filter("export_no < 5"))

    resumed = kind(spark, str(tmp_path))
    resumed.start(orders)
    assert resumed.apply(exports) == list(range(1, 10))
    assert resumed.apply(exports) == []
    assert resumed.applied_exports().count() == 14
    assert_matches_sql(
        resumed.read().drop("prod_retail_price"), render_spec_sql(spec), tiny
    )


def test_older_export_does_not_overwrite_newer_export(spark, tmp_path):
    def make_export(*rows):
        return make_table_from_tuples(
            spark, "order_exports", "export_no order_num quantity", *rows
        )

    facts = OrderFacts(spark, str(tmp_path))
    facts.start(
        make_table_from_tuples(
            spark, "order_details", "order_num quantity", (1, 1), (1, 2), (None, 3)
        )
    )
    facts.apply(make_export((2, 1, 20), (2, 1, 20), (2, None, 21)))
    facts.table.compact()
    facts.apply(make_export((1, 1, 10), (1, None, 11), (1, 5, 12)))
    assert shown(facts.read(), "quantity export_no") == [
        (3, None),
        (11, 1),
        (12, 1),
        (20, 2),
        (20, 2),
        (21, 2),
    ]


def test_summary_excludes_replaced_lines_after_interrupted_upsert(
    spark, tmp_path, monkeypatch
):
    orders = make_table_from_tuples(
        spark,
        "order_details",
        LINE_COLUMNS,
        (1, "2024-01-01", "BACK", 5, 5),
        (2, "2024-02-01", "BACK", 6, 6),
        (2, "2024-02-01", "GONE", 7, 7),
        (3, "2024-02-01", "GONE", 0, 7),
        (4, "2024-02-01", "SAME", 8, 8),
    )
    exports = make_table_from_tuples(
        spark,
        "order_exports",
        f"export_no {LINE_COLUMNS}",
        (1, 2, "2024-02-02", "new ", 9, 9),
    )
    initial = ProductSummary(spark, str(tmp_path))
    initial.start(orders)
    monkeypatch.setattr(initial.facts.table, "upsert", stop)
    with pytest.raises(InterruptedError):
        initial.apply(exports)

    resumed = ProductSummary(spark, str(tmp_path))
    resumed.apply(exports)
    assert shown(
        resumed.read(), "prod_sku retail_price total_prod_revenue last_order_date"
    ) == [
        ("BACK", "5.00", "5.00", "2024-01-01"),
        ("NEW", "9.00", "9.00", "2024-02-02"),
        ("SAME", "8.00", "8.00", "2024-02-01"),
    ]
    latest_version = spark.read.parquet(resumed.table.versions.current()[-1].path)
    assert latest_version.filter(F.col("prod_sku") == "SAME").isEmpty()


def test_apply_before_start_raises(spark, tiny, tmp_path):
    with pytest.raises(RuntimeError, match="start"):
        OrderFacts(spark, str(tmp_path)).apply(read_input(spark, tiny, "order_exports"))


def test_lines_with_null_order_num_are_counted_once_on_retry(
    spark, tmp_path, monkeypatch
):
    summary = ProductSummary(spark, str(tmp_path))
    summary.start(
        make_table_from_tuples(
            spark, "order_details", LINE_COLUMNS, (None, "2024-01-01", "A", 5, 1)
        )
    )
    exports = make_table_from_tuples(
        spark,
        "order_exports",
        f"export_no {LINE_COLUMNS}",
        (1, None, "2024-01-02", "A", 5, 10),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(JsonLinesLog, "append", stop)
        summary.apply(exports)
    summary.apply(exports)
    assert shown(summary.read(), "total_prod_revenue") == [("11.00",)]


def test_incremental_summary_matches_full_rebuild_under_heavy_updates(spark, tmp_path):
    rng = random.Random(8)

    def random_lines(count: int) -> list[tuple]:
        column_choices = (
            [None, *range(40)],
            [None, *(f"2024-01-0{day}" for day in range(1, 6))],
            [None, "a ", *(f"S{i}" for i in range(25))],
            [None, 0, 1, 2],
            [None, "-0.01", 10],
            [None, 1, 2],
        )
        return [tuple(map(rng.choice, column_choices)) for _ in range(count)]

    columns = f"{LINE_COLUMNS} order_subtotal"
    summary = ProductSummary(spark, str(tmp_path), min_range=8)
    summary.start(
        make_table_from_tuples(spark, "order_details", columns, *random_lines(80))
    )
    for export_no in (2, 1, 3):
        export = make_table_from_tuples(
            spark, "order_exports", columns, *random_lines(30)
        )
        summary.apply(export.withColumn("export_no", F.lit(export_no)))
        merged = summary.facts.read()
        assert shown(summary.read()) == shown(
            product_summary(merged, dim_products(merged))
        )
