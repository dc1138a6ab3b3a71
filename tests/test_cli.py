import pytest

from tallyhouse.cli import main
from tallyhouse.queries.gold import CONTROL_COLUMNS_BY_LAYER
from tallyhouse.sources.schemas import LOAD_TIME
from tests.support import shown, write_delivery


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_cli


def test_layers_can_be_loaded_individually_and_queried(run, spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    root = tmp_path / "a warehouse"
    salt_file = tmp_path / "salt"
    warehouse_args = (root, "--prefix", "cli_")
    landing_dir.mkdir()
    assert "no feed files" in run(
        "bronze", landing_dir, *warehouse_args, "--batch-id", "monday", status=1
    )

    write_delivery(landing_dir)
    salt_file.write_text("made-up salt\n")
    run("bronze", landing_dir, *warehouse_args, "--batch-id", "monday")
    assert "error" in run("check", *warehouse_args, status=1)
    run("silver", *warehouse_args)
    assert "dim_date has never been loaded" in run(
        "report", root, tmp_path / "report", status=1
    )
    run("calendar", landing_dir, *warehouse_args)
    run("gold", *warehouse_args, "--as-of", "2024-06-01")
    run(
        "refresh",
        landing_dir,
        tmp_path / "whole",
        "--prefix",
        "cli_whole_",
        "--as-of",
        "2024-06-01",
    )
    for relation in (
        f"{layer}.{name}"
        for layer in CONTROL_COLUMNS_BY_LAYER
        for name in CONTROL_COLUMNS_BY_LAYER[layer]
    ):
        stepwise_df, full_refresh_df = (
            spark.table(f"{prefix}{relation}") for prefix in ("cli_", "cli_whole_")
        )
        assert (
            shown(stepwise_df.drop(LOAD_TIME))
            == shown(full_refresh_df.drop(LOAD_TIME))
            != []
        )
    assert "Jam, Jazz" in run("query", "special_event_revenue", root)
    assert "Active" in run(
        "sql", *warehouse_args, "SELECT * FROM cli_gold.vw_cust_summary"
    )
    assert "30.01" in run(
        "sql", *warehouse_args, "SELECT * FROM cli_gold.vw_revenue_daily"
    )
    assert "fail" not in run("check", *warehouse_args)
    assert "Zoë Quill" in run("query", "top_customers", root)
    assert "500.00" in run("query", "bank_cash_injections", root)

    assert "silver/revenue/" not in run("superseded", root)
    run("silver", *warehouse_args, "--salt-file", salt_file)
    assert "30.01" not in run(
        "sql", *warehouse_args, "SELECT * FROM cli_gold.vw_revenue_daily"
    )
    assert "silver/revenue/00000001" in run("superseded", root)
    assert "monday" in run("log", root, "--rows", 100)


def test_jobs_over_input_tables(run, spark, tiny, tmp_path):
    run("query", "top_products", tiny, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10

    assert "14]" in run("follow", "orders", tiny, tmp_path / "orders")
    assert "[]" in run("follow", "orders", tiny, tmp_path / "orders")

    run("stream", "campaigns", tiny, tmp_path / "campaigns")
    assert list((tmp_path / "campaigns" / "table").iterdir())


def test_share_requires_non_empty_salt(tiny, tmp_path):
    (tmp_path / "salt").write_text("\n")
    with pytest.raises(SystemExit):
        main(["share", tiny, str(tmp_path / "out"), str(tmp_path / "salt")])
