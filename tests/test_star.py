import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.star import Dimension, SalesStar
from tallyhouse.session import configured
from tests.support import (
    NO_BROADCAST_CONF,
    make_table_from_tuples,
    count_rows_read,
    shown,
)

LINE_ITEM_COLUMNS = "cust_num cust_status prod_sku prod_retail_price"


def test_surrogate_keys_are_stable_across_loads_and_never_reused(spark, tmp_path):
    star = SalesStar(spark, str(tmp_path))

    def load_and_read(*line_items) -> list[tuple]:
        star.load(
            make_table_from_tuples(
                spark, "order_details", LINE_ITEM_COLUMNS, *line_items
            )
        )
        return shown(star.read(), f"customer_key product_key {LINE_ITEM_COLUMNS}")

    load_and_read((7, "Old", "m", 1), (9, "Old", "Z ", 2))
    second_batch = [
        (9, "New", "z", 0),
        (3, "New", "a", 4),
        (8, "New", "É", 5),
        (None, "New", None, 6),
    ]
    expected = [
        (0, 0, None, None, None, None),
        (2, 2, 9, "New", "Z", None),
        (3, 3, 3, "New", "A", "4.00"),
        (4, 4, 8, "New", "É", "5.00"),
    ]
    assert load_and_read(*second_batch) == expected == load_and_read(*second_batch)
    customer_rows = shown(
        star.customers.table.read(), "customer_key cust_num cust_status"
    )
    assert (
        customer_rows[:3] == [(0, None, None), (1, 7, "Old"), (2, 9, "New")]
        and len(customer_rows) == 5
    )

    star.products.table.replace(star.products.table.read().filter("product_key <> 3"))
    with pytest.raises(ValueError, match="product_key 3"):
        star.products.require_one_member_each(star.facts.read())


def test_line_items_are_scanned_four_times_on_load_and_once_on_read(spark, tmp_path):
    line_items = [(n % 7, "New", f"sku-{n % 5}", n % 3) for n in range(5000)]
    make_table_from_tuples(
        spark, "order_details", LINE_ITEM_COLUMNS, *line_items
    ).write.parquet(str(tmp_path / "orders"))
    orders_df = spark.read.parquet(str(tmp_path / "orders"))
    star = SalesStar(spark, str(tmp_path / "star"))
    assert count_rows_read(spark, lambda: star.load(orders_df)) // len(line_items) == 4
    assert count_rows_read(spark, lambda: star.read().collect()) // len(line_items) == 1


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_preserves_null_unpriced_and_duplicate_rows_with_or_without_key_counts(
    spark, tmp_path, settings
):
    line_items = [
        (1, "New", "a", 2),
        (2, "Old", "", None),
        *[(1, "New", "A ", -3), (None,) * 4] * 300,
    ]
    expected = [
        *[(0, 0, None, None, None, None)] * 300,
        *[(1, 2, 1, "New", "A", "2.00")] * 301,
        (2, 1, 2, "Old", "", None),
    ]
    with configured(spark, settings):
        SalesStar(spark, str(tmp_path)).load(
            make_table_from_tuples(
                spark, "order_details", LINE_ITEM_COLUMNS, *line_items
            )
        )
        star = SalesStar(spark, str(tmp_path))
        assert (
            shown(star.read(), f"customer_key product_key {LINE_ITEM_COLUMNS}")
            == expected
        )
        assert ("customer_key", 1, 301) in shown(star.key_uses.read())
        star.key_uses.replace(star.key_uses.read().limit(0))
        assert (
            shown(star.read(), f"customer_key product_key {LINE_ITEM_COLUMNS}")
            == expected
        )


def test_load_with_null_foreign_keys_leaves_empty_fact_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def add_null_keys(dimension, df, key_counts):
        return df.withColumn(dimension.key, F.lit(None))

    star = SalesStar(spark, str(tmp_path))
    assert (
        star.load(make_table_from_tuples(spark, "order_details", LINE_ITEM_COLUMNS))
        == 0
    )
    monkeypatch.setattr(Dimension, "add_keys", add_null_keys)
    with pytest.raises(ValueError, match="customer_key None"):
        star.load(
            make_table_from_tuples(
                spark, "order_details", LINE_ITEM_COLUMNS, (1, "New", "a", 2)
            )
        )
    assert shown(star.read()) == []
