"""Tests for the masked export. The salts are dummy values."""

import duckdb
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans import sharing
from tallyhouse.plans.sharing import (
    DATASET_DATE_COLUMNS,
    LeakFound,
    build_export_manifest,
    export_masked,
)
from tallyhouse.privacy.demographics import require_k_anonymity
from tallyhouse.privacy.phrases import MASK, TermMasker
from tallyhouse.queries.specs import render_spec_sql
from tallyhouse.sources.files import Folder
from tallyhouse.sources.inputs import read_input, read_raw_tables
from tallyhouse.sources.schemas import CLEANED_SCHEMAS, FEED_SCHEMAS
from tallyhouse.sources.scratch import staged
from tests.support import (
    assert_matches_sql,
    make_table_from_tuples,
    sort_rows,
    count_rows_read,
    shown,
    table,
)

SALT = "made-up salt"


@pytest.fixture(scope="module")
def terms(spark):
    return make_table_from_tuples(
        spark, "sensitive_terms", "term_text", ("lodge",), ("ask",)
    )


@pytest.fixture
def export(spark, tiny, terms, tmp_path):
    def run_export(terms=terms, **options) -> str:
        raw_tables = read_raw_tables(spark, tiny)
        locations_df = read_input(spark, tiny, "location_pool")
        export_masked(raw_tables, terms, locations_df, str(tmp_path), SALT, **options)
        return str(tmp_path)

    return run_export


def read_data_sets(export_dir: str) -> dict[str, list]:
    path_template = export_dir.removeprefix("file:") + "/{}/*.parquet"
    return {
        name: sort_rows(duckdb.read_parquet(path_template.format(name)).fetchall())
        for name in DATASET_DATE_COLUMNS
    }


def test_export_is_complete_masked_and_deterministic(spark, tiny, export, tmp_path):
    first_export_dir = export()
    sources = {name: name for name in DATASET_DATE_COLUMNS} | {
        "revenue": f"({render_spec_sql('silver_revenue')})"
    }
    manifest_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS data_set, count(*) AS row_count, min({date_column})::DATE AS first_date, "
        f"max({date_column})::DATE AS last_date FROM {sources[name]}"
        for name, date_column in DATASET_DATE_COLUMNS.items()
    )
    assert_matches_sql(
        build_export_manifest(spark, first_export_dir), manifest_sql, tiny
    )

    exported = read_data_sets(first_export_dir)
    exported_strings = {
        v
        for rows in exported.values()
        for row in rows
        for v in row
        if isinstance(v, str)
    }
    sensitive_columns = {
        "order_details": "cust_last_name, cust_email, cust_city",
        "email_campaigns": "email_title, email_subject",
        "bank_transactions": "bank_transaction_name, bank_memo",
    }
    for name, columns in sensitive_columns.items():
        rows = duckdb.sql(f"SELECT {columns} FROM '{tiny}/{name}.parquet'").fetchall()
        assert not exported_strings & {
            value for row in rows for value in row if value and value.strip()
        }
    assert f"{MASK} Guests" in exported_strings
    assert not [
        text for text in exported_strings if SALT in text or "lodge" in text.lower()
    ]
    assert "Retail" not in exported_strings

    with pytest.raises(FileExistsError, match="earlier export"):
        export()
    previous_files = set(tmp_path.glob("*/*.parquet"))
    second_export_dir = export(
        write=lambda df, path: df.write.parquet(path, mode="overwrite")
    )
    assert {directory.name for directory in tmp_path.iterdir()} == set(
        DATASET_DATE_COLUMNS
    )
    assert not previous_files & set(tmp_path.glob("*/*.parquet"))
    assert read_data_sets(second_export_dir) == exported


def test_export_preserves_null_and_duplicate_rows(spark, tiny, terms, tmp_path):
    raw_tables = {feed: table(spark, feed, {}, {}) for feed in FEED_SCHEMAS}
    locations_df = read_input(spark, tiny, "location_pool")
    export_masked(raw_tables, terms, locations_df, str(tmp_path), SALT)
    exported = read_data_sets(str(tmp_path))
    assert exported.pop("revenue") == []
    for rows in exported.values():
        assert [set(row) for row in rows] == [{None}, {None}]


def test_export_scans_rows_only_for_masking_and_leak_checks(
    spark, tiny, terms, tmp_path
):
    # The names are synthetic.
    line_items = [(n % 7, f"Quill {n % 7}", "RED-1") for n in range(20_000)]
    orders_df = make_table_from_tuples(
        spark, "order_details", "cust_num cust_last_name prod_sku", *line_items
    )
    orders_df.write.parquet(str(tmp_path / "order_details.parquet"))
    raw_tables = {feed: table(spark, feed) for feed in FEED_SCHEMAS}
    raw_tables["order_details"] = read_input(spark, str(tmp_path), "order_details")
    locations_df = read_input(spark, tiny, "location_pool")
    export_dir = str(tmp_path / "new" / "an export")
    rows_read = count_rows_read(
        spark, lambda: export_masked(raw_tables, terms, locations_df, export_dir, SALT)
    )
    assert rows_read // len(line_items) == 4
    row_counts = dict(
        shown(build_export_manifest(spark, export_dir), "data_set row_count")
    )
    assert row_counts == dict.fromkeys(DATASET_DATE_COLUMNS, 0) | {
        "order_details": len(line_items)
    }


def test_staged_output_publishes_across_file_systems_and_never_overwrites(
    spark, tmp_path
):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.elsewhere.link./out", tmp_path.as_uri())
    with staged(spark.range(2), publish_as="viewfs://elsewhere/out/rows"):
        assert not list(tmp_path.iterdir())
    with pytest.raises(AnalysisException, match="already exists"):
        with staged(spark.range(3), publish_as=str(tmp_path / "rows")):
            pass
    assert not Folder(spark, str(tmp_path)).hand_over(
        "rows", str(tmp_path / "not claimed")
    )
    assert shown(spark.read.parquet(str(tmp_path / "rows"))) == [(0,), (1,)]


@pytest.mark.parametrize("max_pattern_terms", [2, 1], ids=["pattern", "join"])
def test_leak_check_counts_distinct_values_and_ignores_nulls_guests_and_pseudonyms(
    spark, terms, max_pattern_terms
):
    # The names and addresses are synthetic.
    columns = "cust_first_name cust_last_name cust_email cust_city"
    anonymous_rows = [(None,) * 4, ("Guest", None, None, None)]
    unmasked_df = make_table_from_tuples(
        spark,
        "order_details",
        columns,
        *anonymous_rows,
        *[("Zoë", "Ely", "z@e.test", None)] * 2,
    )
    masker = TermMasker(terms, max_pattern_terms)

    def check_for_leaks(*rows) -> None:
        exported_df = make_table_from_tuples(
            spark, "order_details", columns, *anonymous_rows, *rows, *rows
        )
        sharing.require_no_leaks({"order_details": exported_df}, unmasked_df, masker)

    check_for_leaks(("First-ask", "", None, "ELY"), (None, None, None, f"{MASK} Park"))
    with pytest.raises(LeakFound, match="^2 true names"):
        check_for_leaks(("ely ", "ZOË", None, None), (None, "Ely", None, None))
    with pytest.raises(LeakFound, match="^1 texts"):
        check_for_leaks((None, None, None, f"{MASK} Lodge"))


def test_export_with_unmasked_names_leaves_no_output(export, tmp_path, monkeypatch):
    monkeypatch.setattr(sharing, "pseudonymize", lambda orders, salt: orders)
    with pytest.raises(LeakFound, match="true names"):
        export()
    assert not list(tmp_path.iterdir())


def test_leak_check_detects_sensitive_terms(spark, tiny, terms):
    raw_tables = read_raw_tables(spark, tiny)
    with pytest.raises(LeakFound, match="listed terms"):
        sharing.require_no_leaks(
            raw_tables, raw_tables["order_details"].limit(0), TermMasker(terms)
        )


@pytest.mark.parametrize(
    "term", ["red-", "spring24", "oakvale"], ids=["SKU", "campaign", "city"]
)
def test_sensitive_term_in_id_or_location_aborts_export(spark, tmp_path, term):
    raw_tables = {feed: table(spark, feed) for feed in FEED_SCHEMAS}
    line_item = {"cust_num": 1, "prod_sku": "RED-1", "cust_status": "ClubMember"}
    raw_tables["order_details"] = table(spark, "order_details", line_item)
    raw_tables["email_campaigns"] = table(
        spark, "email_campaigns", {"unique_id": "Spring24"}
    )
    locations_df = make_table_from_tuples(
        spark, "location_pool", "place_id place_city", (1, "Oakvale")
    )
    terms = make_table_from_tuples(
        spark, "sensitive_terms", "term_text", ("club",), (term,)
    )
    is_location = term == "oakvale"
    with pytest.raises(LeakFound, match="listed terms"):
        export_masked(
            raw_tables,
            terms,
            locations_df,
            str(tmp_path),
            SALT,
            accept_terms_in_ids=is_location,
        )
    assert not list(tmp_path.iterdir())

    if term == "red-":
        export_masked(
            raw_tables,
            terms,
            locations_df,
            str(tmp_path),
            SALT,
            accept_terms_in_ids=True,
        )
        assert {"RED-1", f"{MASK}Member"} <= set(
            *read_data_sets(str(tmp_path))["order_details"]
        )


def test_demographics_are_minimally_generalized_for_k_anonymity(spark, tmp_path):
    demographics = [
        *[("1970-01-01", "xa", "Ély "), ("1970-12-31", "XA", "ély")],
        *[("1971-01-01", "XA", "Ély"), ("1979-01-01", "XA", "Ély")],
        *[("1970-01-01", "XA", "Ely"), ("1975-01-01", "XA", None)],
        *[(None, "XA", "Ély"), (None, "XB", "Ély")],
        ("1980-01-01", "XA", "Ély"),
    ]
    columns = "cust_num cust_birth_date cust_state cust_city"
    customer_rows = (
        (cust_num, *attributes) for cust_num, attributes in enumerate(demographics)
    )
    customers_df = make_table_from_tuples(
        spark, CLEANED_SCHEMAS["dim_customers"], columns, *customer_rows
    )
    orders_df = make_table_from_tuples(
        spark, "order_details", "cust_num order_total", (0, 1000), (8, 1000)
    )
    result_rows = shown(
        sharing.release_demographics(customers_df, orders_df, str(tmp_path), k=2)
    )
    assert [row[1:] for row in result_rows[::2]] == [
        (1, 1970, 1970, "XA", "ÉLY", 2, "High Value"),
        (2, 1970, 1979, "XA", "ÉLY", 2, "No Spend"),
        (3, 1970, 1979, "XA", None, 2, "No Spend"),
        (4, None, None, None, None, 2, "No Spend"),
        (None,) * 7,
    ]
    released_df = spark.read.parquet(*map(str, tmp_path.iterdir()))
    assert shown(released_df) == sort_rows(row[1:] for row in result_rows[:8])
    with pytest.raises(ValueError, match="4 released groups"):
        require_k_anonymity(released_df, 3)
