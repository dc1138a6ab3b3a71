"""End-to-end batch tests from CSV files to views, using synthetic data and injected failures."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quality import STANDARD_CHECKS, QualityCheck
from tallyhouse.plans.batch import BatchFailed, load_log, open_batch
from tallyhouse.plans.bronze import load_bronze
from tallyhouse.plans.gold import attach_catalog, publish_gold
from tallyhouse.plans.quality import read_findings, run_quality_checks
from tallyhouse.plans.refresh import refresh_warehouse
from tallyhouse.plans.reporting import refresh_report
from tallyhouse.plans.silver import load_silver, build_table_specs
from tallyhouse.queries.layers import create_scratch_warehouse
from tallyhouse.queries.revenue import special_event_revenue
from tallyhouse.reports import products
from tallyhouse.sources.inputs import read_raw_tables
from tallyhouse.sources.schemas import FEED_SCHEMAS, LOAD_TIME, SILVER_SCHEMAS
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_table_from_tuples,
    shown,
    table,
    write_delivery,
)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return create_scratch_warehouse(spark)


def make_bank_feed(spark, *amounts):
    columns = "bank_date bank_transaction_name bank_amount"
    rows = (("2024-01-01", "EVENTBRITE", amount) for amount in amounts)
    return {
        "bank_transactions": make_table_from_tuples(
            spark, "bank_transactions", columns, *rows
        )
    }


def get_logged_steps(warehouse, attempt: int, columns: str) -> list[tuple]:
    steps = load_log(warehouse).filter(f"attempt = {attempt} AND step_no IS NOT NULL")
    return [row[1:] for row in shown(steps, f"step_no {columns}")]


def test_failed_refresh_resumes_without_rerunning_completed_steps(
    spark, warehouse, tmp_path, monkeypatch
):
    write_delivery(tmp_path, without="special_events_calendar.csv")
    with pytest.raises(BatchFailed) as exc_info:
        refresh_warehouse(str(tmp_path), warehouse)
    assert "PATH_NOT_FOUND" in str(exc_info.value.__cause__)
    write_delivery(tmp_path)
    refresh_warehouse(str(tmp_path), warehouse, batch_id=exc_info.value.batch_id)

    batches = load_log(warehouse).filter("step_no IS NULL AND seconds > 0")
    assert shown(batches, "attempt status") == [(1, "failed"), (2, "loaded")]
    statuses = [status for status, in get_logged_steps(warehouse, 2, "status")]
    assert statuses[:14] == ["kept"] * 14 and set(statuses[14:]) == {"loaded"}

    assert shown(warehouse.read("gold", "vw_revenue_daily")) == [
        ("2024-05-01", "Retail", "30.01")
    ]
    summary = warehouse.read("gold", "vw_cust_summary")
    assert shown(summary, "cust_full_name cust_total_spend") == [("Zoë Quill", "22.00")]
    assert shown(
        warehouse.read("gold", "fact_sm_data"), "total_follows total_visits"
    ) == [(1, 55)]
    rejects = warehouse.read("audit", "rejected_lines")
    assert shown(rejects, "line_no reason bad_column") == [
        (5, "bad_value", "bank_date")
    ]
    assert (
        warehouse.read("silver", "dim_date")
        .filter("special_event = 'Jam, Jazz'")
        .count()
        == 2
    )
    assert warehouse.read("audit", "quality_results").count() == 11

    report_dir = str(tmp_path / "report")
    as_of = datetime(2024, 6, 1, 12)
    first_report_path = refresh_report(warehouse, report_dir, as_of)
    failing_column = F.raise_error("made-up fault").cast("int").alias("sales_rank")
    monkeypatch.setattr(
        products, "top_products", lambda summary: summary.select(failing_column)
    )
    with pytest.raises(Exception, match="made-up fault"):
        refresh_report(warehouse, report_dir, as_of)
    assert [f"file:{folder}" for folder in (tmp_path / "report").iterdir()] == [
        first_report_path
    ]

    attached_warehouse = Warehouse(
        spark, warehouse.folder.path, prefix=f"{warehouse.prefix}copy_"
    )
    attach_catalog(attached_warehouse)
    assert shown(attached_warehouse.read("gold", "vw_cust_summary")) == shown(summary)

    with open_batch(warehouse) as batch:
        load_silver(batch, tables=["revenue"])
    with pytest.raises(ValueError, match="different loads"):
        refresh_report(warehouse, report_dir, as_of)


def test_feed_reload_is_idempotent_and_preserves_other_feeds(warehouse, tmp_path):
    write_delivery(tmp_path)
    for feeds in (["bank_transactions", "facebook_data"], ["facebook_data"]):
        with open_batch(warehouse) as batch:
            load_bronze(batch, str(tmp_path), feeds)
        assert warehouse.read("bronze", "bank_transactions").count() == 3
        assert warehouse.read("bronze", "facebook_data").count() == 1
        assert warehouse.read("audit", "rejected_lines").count() == 1
        assert shown(warehouse.read("audit", "feed_files"), "loaded_rows") == [
            (1,),
            (3,),
        ]


@pytest.mark.parametrize("leaves_a_folder", [False, True])
def test_missing_feed_fails_load_and_preserves_existing_rows(
    warehouse, tmp_path, leaves_a_folder
):
    write_delivery(tmp_path)
    with open_batch(warehouse) as batch:
        load_bronze(batch, str(tmp_path))

    next_delivery = tmp_path / "later"
    (next_delivery / "order_details" if leaves_a_folder else next_delivery).mkdir(
        parents=True
    )
    for feed in FEED_SCHEMAS.keys() - {"order_details"}:
        (next_delivery / f"{feed}.csv").write_text("only a header\n")
    with pytest.raises(BatchFailed, match="bronze.order_details"), open_batch(
        warehouse
    ) as batch:
        load_bronze(batch, str(next_delivery))
    assert [warehouse.read("bronze", feed).count() for feed in FEED_SCHEMAS] == [
        0,
        2,
        1,
        1,
        1,
    ]
    assert shown(warehouse.read("audit", "feed_files"), "loaded_rows") == [
        *zip([0, 1, 1, 1, 2])
    ]

    (next_delivery / "order_details.csv").write_text("only a header\n")
    with open_batch(warehouse, batch.batch_id) as batch:
        load_bronze(batch, str(next_delivery))
    assert (
        get_logged_steps(warehouse, 2, "status row_count")[2:]
        == [("kept", 0)] + [("loaded", 0)] * 4
    )
    assert shown(warehouse.read("audit", "feed_files"), "loaded_rows") == [(0,)] * 5


def test_checks_and_queries_error_on_unloaded_tables(spark, warehouse):
    with open_batch(warehouse) as batch:
        load_silver(batch, make_bank_feed(spark, 1), ["revenue"])
        statuses = dict(shown(run_quality_checks(batch), "check_name status"))
    assert all(
        (statuses[c.name] == "error") == (c.table != "revenue") for c in STANDARD_CHECKS
    )
    with pytest.raises(FileNotFoundError, match="silver.dim_date"):
        special_event_revenue(spark, warehouse.folder.path)


def test_failed_step_aborts_batch_and_retry_completes_it(spark, warehouse, tiny):
    raw_tables = read_raw_tables(spark, tiny)
    with open_batch(warehouse) as batch:
        load_silver(batch, make_bank_feed(spark, 1, 2), ["revenue"])
    failing_column = F.when(
        F.col("bank_amount") < 0, F.raise_error("made-up fault")
    ).otherwise(1)
    failing_tables = raw_tables | {
        "bank_transactions": raw_tables["bank_transactions"].withColumn(
            "bank_amount", failing_column
        )
    }

    with pytest.raises(BatchFailed, match="silver.revenue") as exc_info:
        with open_batch(warehouse) as batch:
            load_silver(batch, failing_tables)
    assert not any(
        warehouse.table("silver", name).exists()
        for name in list(build_table_specs())[4:]
    )
    log = load_log(warehouse).filter(
        (F.col("batch_id") == batch.batch_id) & F.isnotnull("step_no")
    )
    entries = shown(log, "step_no status row_count error_message")
    assert [entry[1] for entry in entries] == ["loaded"] * 3 + ["failed"] + [
        "skipped"
    ] * 3
    assert entries[3][2] == warehouse.read("silver", "revenue").count() == 2
    assert "made-up fault" in entries[3][3]

    with open_batch(warehouse, exc_info.value.batch_id) as batch:
        load_silver(batch, raw_tables)
    assert (
        get_logged_steps(warehouse, 2, "status") == [("kept",)] * 3 + [("loaded",)] * 4
    )
    for name, (feed, transform) in build_table_specs().items():
        stored_rows = warehouse.read("silver", name).collect()
        assert_same_rows(
            [row[:-1] for row in stored_rows], transform(raw_tables[feed]).collect()
        )
        assert {row[LOAD_TIME] for row in stored_rows} == {batch.load_time}


def test_gold_views_reflect_subsequent_silver_loads(spark, warehouse):
    def read_daily_revenue() -> list:
        return shown(
            spark.table(warehouse.name("gold", "vw_revenue_daily")), "total_revenue"
        )

    with open_batch(warehouse) as batch:
        publish_gold(batch)
    assert read_daily_revenue() == []
    for amounts, total in [((1, 2), "3.00"), ((5,), "5.00")]:
        with open_batch(
            Warehouse(spark, warehouse.folder.path, warehouse.prefix)
        ) as batch:
            load_silver(batch, make_bank_feed(spark, *amounts), ["revenue"])
        assert read_daily_revenue() == [(total,)]
    warehouse.reset("silver")
    assert read_daily_revenue() == []


def test_masked_load_does_not_store_unmasked_amounts(spark, warehouse):
    amounts = [9_999_999_999 - n for n in range(50)]
    with open_batch(warehouse) as batch:
        load_silver(
            batch, make_bank_feed(spark, *amounts), ["revenue"], salt="made-up salt"
        )
    stored_df = spark.read.parquet(
        warehouse.table("silver", "revenue").versions.current()[0].path
    )
    assert stored_df.columns == SILVER_SCHEMAS["revenue"].names
    assert (
        1.5 < stored_df.agg(F.sum("transaction_amount")).first()[0] / sum(amounts) < 2.5
    )


def test_masked_load_returns_paths_of_unmasked_versions(spark, warehouse):
    unmasked_paths = []
    for salt in ("made-up salt", None, "made-up salt"):
        with open_batch(warehouse) as batch:
            unmasked_paths += load_silver(
                batch, make_bank_feed(spark, 1000), ["revenue"], salt
            )
    assert len(unmasked_paths) == 1
    assert shown(spark.read.parquet(*unmasked_paths), "transaction_amount") == [
        ("1000.00",)
    ]


def test_quality_checks_detect_and_persist_findings_when_another_check_errors(
    spark, warehouse
):
    dirty_tables = {
        "dim_customers": [
            {"data_quality_flag": "Complete"},
            {"data_quality_flag": "Incomplete"},
        ],
        "revenue": [
            {"revenue_type": revenue_type}
            for revenue_type in (None, "Retail", "Hospitality", "Events")
        ],
        "order_details": [{"order_num": None}, {"order_num": 0}],
        "email_campaigns": [
            {"unique_id": "a", "email_audience": "\t", "send_date": "2024-01-01"},
            {"unique_id": "A ", "email_audience": "All", "send_date": "1900-01-01"},
        ],
    }
    for name in ("facebook_data", "instagram_data"):
        dirty_tables[name] = [dict.fromkeys(SILVER_SCHEMAS[name].names[1:6], 0), {}]
    warehouse.create("silver", dirty_tables)
    for name, rows in dirty_tables.items():
        warehouse.replace("silver", name, table(spark, SILVER_SCHEMAS[name], *rows))

    broken_check = QualityCheck(
        "broken", "revenue", lambda df: df.filter("no_such_column")
    )
    passing_check = QualityCheck("quiet", "revenue", lambda df: df.filter("false"))
    with open_batch(warehouse, parallelism=1) as batch:
        results = run_quality_checks(
            batch, [broken_check, passing_check, *STANDARD_CHECKS]
        )
    expected_violations = [
        (c.name, 1, "review" if c.for_review else "fail") for c in STANDARD_CHECKS
    ]
    assert shown(results) == sorted(
        [("broken", None, "error"), ("quiet", 0, "pass"), *expected_violations]
    )
    assert [read_findings(warehouse, check).count() for check in STANDARD_CHECKS] == [
        1
    ] * 11


def test_create_rejects_prefix_used_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.create("gold")
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).create("gold")


def test_silver_is_preserved_when_bronze_was_never_loaded(spark, warehouse):
    with open_batch(warehouse) as batch:
        load_silver(batch, make_bank_feed(spark, 1), ["revenue"])
    with pytest.raises(BatchFailed), open_batch(warehouse) as batch:
        load_silver(batch, tables=["revenue"])
    assert warehouse.read("silver", "revenue").count() == 1
