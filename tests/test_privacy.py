"""Tests for data masking. All names, emails, memos and salts are synthetic."""

import math
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.customers import dim_customers
from tallyhouse.operators.revenue import label_bank_lines
from tallyhouse.privacy.customers import PII_COLUMNS, pseudonymize, randomize_locations
from tallyhouse.privacy.figures import perturb_measures
from tallyhouse.privacy.labels import mask_revenue_types
from tallyhouse.privacy.payers import scrub_payer_names
from tallyhouse.privacy.phrases import MASK, TermMasker
from tallyhouse.queries import privacy, silver
from tallyhouse.queries.settings import SALT_SETTING, SALT_VARIABLE
from tallyhouse.queries.specs import render_spec_sql
from tallyhouse.session import configured
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.schemas import CLEANED_SCHEMAS
from tallyhouse.sources.scratch import BROADCAST_ROWS_SETTING, MaterializedLookup
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    connect_duckdb,
    make_table_from_tuples,
    sort_rows,
    get_query_plan,
    shown,
)

SALT = "made-up salt"


def scale_by_percent(value, percent: int):
    if value is None:
        return None
    precision = Decimal("0.01" if isinstance(value, Decimal) else 1)
    return (Decimal(value) * percent / 100).quantize(precision, ROUND_HALF_UP)


def infer_scale_percent(original: tuple, masked: tuple) -> int | None:
    """Return the scale percentage shared by a row's measures, or None if they are too small to infer it."""
    pairs = list(zip(original, masked, strict=True))
    estimates = [
        round(100 * after / before)
        for before, after in pairs
        if abs(before or 0) >= (1 if isinstance(before, Decimal) else 100)
    ]
    candidates = estimates[:1] or range(100, 301)
    assert any(
        all(scale_by_percent(before, p) == after for before, after in pairs)
        for p in candidates
    )
    return estimates[0] if estimates else None


def assert_uniform(percents) -> None:
    observed = [percent for percent in percents if percent is not None]
    assert set(observed) <= set(range(100, 301)) and len(set(observed)) >= 190
    assert 190 < sum(observed) / len(observed) < 210


def test_order_line_measures_share_one_uniform_random_factor(spark, small):
    rows = privacy.perturb_order_measures(spark, small).collect()
    assert len(rows) == read_input(spark, small, "order_details").count()
    assert_uniform(infer_scale_percent(row[3:7], row[7:]) for row in rows)


def test_campaign_metrics_share_one_uniform_random_factor(spark, small):
    count_columns = [
        "total_recipients",
        "successful_deliveries",
        "unique_opens",
        "unique_clicks",
    ]
    campaigns = read_input(spark, small, "email_campaigns")
    masked_df = perturb_measures(campaigns, SALT, count_columns, prefix="new_")
    rows = masked_df.select(
        *count_columns, *(f"new_{name}" for name in count_columns)
    ).collect()
    assert_uniform(infer_scale_percent(row[:4], row[4:]) for row in rows)

    query_rows = privacy.perturb_campaign_metrics(spark, small).collect()
    assert len(query_rows) == len(rows)
    assert_uniform(infer_scale_percent(row[2:3], row[3:4]) for row in query_rows)


def test_masked_revenue_preserves_rows_and_labels(spark, small):
    masked_df = silver.silver_revenue_masked(spark, small)
    assert_uniform(
        infer_scale_percent(row[4:5], row[5:]) for row in masked_df.collect()
    )
    unmasked_sql = f"""
        SELECT transaction_date, transaction_name, revenue_type, retail_revenue_source,
               transaction_amount AS true_amount FROM ({render_spec_sql("silver_revenue")})"""
    assert_matches_sql(masked_df.drop("transaction_amount"), unmasked_sql, small)


def test_perturbation_is_deterministic_per_salt_and_does_not_overflow(spark):
    boundary_rows = [(n, 2**31 - 1, "-9999999999.99") for n in range(40)]
    orders = make_table_from_tuples(
        spark, "order_details", "order_num quantity order_total", *boundary_rows
    )

    def perturb(rows, salt):
        return shown(perturb_measures(rows, salt, ["quantity"], ["order_total"]))

    assert (
        perturb(orders, SALT)
        == perturb(orders.repartition(3), SALT)
        != perturb(orders, "other")
    )
    with pytest.raises(ValueError, match="salt"):
        perturb(orders, "")


def test_pseudonyms_are_stable_distinct_and_preserve_customer_classification(spark):
    first_names = ["Ana", "guest ", " Guest", "", None]
    emails = ["a@b.com", "A@B.EDU", "a@b.com ", "a@b.io", "", None]
    pii_rows = [
        (first, last, email)
        for first in first_names
        for last in ("Li", None)
        for email in emails
    ]
    lines = [
        (cust_num, *pii, "1990-01-01", 94110) for cust_num, pii in enumerate(pii_rows)
    ]
    columns = f"cust_num {' '.join(PII_COLUMNS)}"
    orders = make_table_from_tuples(
        spark, "order_details", f"{columns} cust_birth_date cust_zip", *lines
    )
    masked_df = pseudonymize(orders, SALT)

    masked_rows = [row[1:] for row in shown(masked_df, columns)]
    for old, new in zip(sum(pii_rows, ()), sum(masked_rows, ()), strict=True):
        assert (old == new) == (old in (None, "guest ")) and len(new or "") <= 50
    assert (
        max(
            Counter(value for row in masked_rows for value in row[1:] if value).values()
        )
        == 1
    )

    def classify_customers(rows):
        customers = dim_customers(rows).withColumn("no_email", F.isnull("cust_email"))
        return shown(customers, "cust_num cust_status data_quality_flag no_email")

    assert classify_customers(masked_df) == classify_customers(orders)

    null_key_df = pseudonymize(
        orders.withColumn("cust_num", F.lit(None).cast("long")), SALT
    )
    assert null_key_df.select("cust_last_name").dropna().distinct().count() == 1


def test_locations_are_sampled_intact_uniformly_and_independently(spark, medium):
    pool = read_input(spark, medium, "location_pool")
    assignments = shown(privacy.randomize_customer_locations(spark, medium))
    cursor = connect_duckdb(medium).execute(
        "SELECT count(DISTINCT cust_num) FROM order_details"
    )
    [(customer_count,)] = cursor.fetchall()
    assert len(assignments) == len({row[0] for row in assignments}) == customer_count

    counts = Counter(row[1:] for row in assignments)
    locations = shown(pool)
    mean = customer_count / len(locations)
    assert set(counts) == set(locations)
    assert all(
        abs(count - mean) <= 6 * math.sqrt(mean) + 6 for count in counts.values()
    )

    subset_df = make_table_from_tuples(
        spark,
        "order_details",
        "cust_num cust_city",
        (None, "Ely"),
        (assignments[5][0], "Ely"),
    )
    randomized_df = randomize_locations(
        subset_df, pool.repartition(3), privacy.get_masking_salt(spark)
    )
    columns = "cust_num place_id cust_city cust_state cust_zip"
    assert shown(randomized_df, columns) == [(None,) * 5, assignments[5]]


def reference_mask(text: str | None, terms: list[str | None]) -> tuple:
    if text is None:
        return None, 0
    valid_terms = [term.lower() for term in terms if term and term.strip(" ")]
    masked, count = "", 0
    while text:
        match_length = max(
            (len(term) for term in valid_terms if text.lower().startswith(term)),
            default=0,
        )
        masked += MASK if match_length else text[0]
        count += bool(match_length)
        text = text[match_length or 1 :]
    return masked, count


@pytest.mark.parametrize(
    "max_pattern_terms", [0, 100], ids=["joined", "as one pattern"]
)
def test_term_masking_matches_reference_implementation(spark, max_pattern_terms):
    terms = [
        "ab",
        "AB",
        "abc",
        "abcab",
        "bé",
        "É+",
        "a.",
        "(c) ",
        "\\E",
        "ask",
        "]a",
        "🍇",
    ]
    terms += [" ", "", None]
    rng = random.Random(4)
    fragments = [*"abcABCéÉe+.() \\🍇\n", MASK, "abc", "(C) "]
    memos = [None, "", *("".join(rng.choices(fragments, k=14)) for _ in range(400))] * 2
    bank_df = make_table_from_tuples(
        spark, "bank_transactions", "bank_memo", *zip(memos)
    )
    masker = TermMasker(
        make_table_from_tuples(spark, "sensitive_terms", "term_text", *zip(terms)),
        max_pattern_terms,
    )
    expected = sort_rows(reference_mask(memo, terms) for memo in memos)
    assert (
        shown(masker.mask(bank_df, "bank_memo"), "bank_memo replacements") == expected
    )


def test_join_and_regex_strategies_use_same_case_folding(spark):
    cased_chars = [c for c in map(chr, range(0x20000)) if c.lower() != c.upper()]
    terms = make_table_from_tuples(
        spark,
        "sensitive_terms",
        "term_text",
        *zip(c for c in cased_chars if c.islower()),
    )
    bank_df = make_table_from_tuples(
        spark, "bank_transactions", "bank_amount bank_memo", *enumerate(cased_chars)
    )
    join_rows, regex_rows = (
        shown(TermMasker(terms, max_pattern_terms).mask(bank_df, "bank_memo"))
        for max_pattern_terms in (0, 9999)
    )
    assert join_rows == regex_rows

    terms = make_table_from_tuples(
        spark, "sensitive_terms", "term_text", ("µ-Brut",), ("ϑς",)
    )
    bank_df = make_table_from_tuples(
        spark, "bank_transactions", "bank_memo", ("µ-Brut ϑς".upper(),)
    )
    for max_pattern_terms in (0, 9999):
        assert shown(
            TermMasker(terms, max_pattern_terms).mask(bank_df, "bank_memo"),
            "replacements",
        ) == [(2,)]


def test_masking_without_salt_raises(spark, tiny, monkeypatch):
    monkeypatch.delenv(SALT_VARIABLE, raising=False)
    with configured(spark, {SALT_SETTING: ""}), pytest.raises(
        ValueError, match="secret salt"
    ):
        privacy.pseudonymize_customers(spark, tiny)


def test_revenue_type_mapping_must_be_one_to_one_and_complete(spark):
    revenue = make_table_from_tuples(
        spark, CLEANED_SCHEMAS["revenue"], "revenue_type", ("Retail",), (None,)
    )
    assert shown(mask_revenue_types(revenue, {"Retail": "X"}), "masked_type") == [
        (None,),
        ("X",),
    ]
    with pytest.raises(ValueError, match="same label"):
        mask_revenue_types(revenue, {"Retail": "X", "Events": "X"})
    with pytest.raises(Exception, match="lacks a value"):
        mask_revenue_types(revenue, {"Events": "X"}).collect()


def get_bank_labels(bank_df) -> list[tuple]:
    columns = (
        "bank_date bank_amount transaction_type revenue_type retail_revenue_source"
    )
    return shown(label_bank_lines(bank_df), columns)


def test_payer_has_same_pseudonym_in_descriptions_and_memos(spark):
    lines = [
        ("ZELLE INSTANT PMT FROM ZOË D'ARCY-LI 0042", "thanks, Zoë D'Arcy-Li!"),
        ("Card Purchase zoë d'arcy-li", None),
        ("DEPOSIT", "from ZOË D'ARCY-LI and Pat, not Patricia"),
        ("ZELLE STANDARD PMT FROM PAT", ""),
        ("ZELLE INSTANT PMT FROM CUSTOMER 7", "customer refund"),
        ("ZELLE INSTANT PMT FROM CUSTOMER PAT", None),
        ("ZELLE INSTANT PMT FROM CUSTOMERSON", None),
        ("INCOMING WIRE EVENTBRITE PAYOUTS", None),
        ("INCOMING WIRE LI, ANN JR.", None),
        (None, None),
    ]
    columns = "bank_amount bank_transaction bank_transaction_name bank_memo"
    credits = ((amount, "CREDIT", *line) for amount, line in enumerate(lines))
    bank_df = make_table_from_tuples(spark, "bank_transactions", columns, *credits)
    scrubbed_df = scrub_payer_names(bank_df, SALT)
    rows = shown(
        scrubbed_df,
        "bank_amount payer_id bank_transaction_name bank_memo names_replaced",
    )
    zoe_id, pat_id = rows[0][1], rows[3][1]
    assert zoe_id != pat_id
    assert [row[2:] for row in rows[:6]] == [
        (f"ZELLE INSTANT PMT FROM {zoe_id} 0042", f"thanks, {zoe_id}!", 2),
        (f"Card Purchase {zoe_id}", None, 1),
        ("DEPOSIT", f"from {zoe_id} and {pat_id}, not Patricia", 2),
        (f"ZELLE STANDARD PMT FROM {pat_id}", "", 1),
        ("ZELLE INSTANT PMT FROM CUSTOMER 7", "customer refund", 0),
        (f"ZELLE INSTANT PMT FROM CUSTOMER {pat_id}", None, 1),
    ]
    assert rows[8][2] == f"INCOMING WIRE {rows[8][1]}"
    assert get_bank_labels(scrubbed_df) == get_bank_labels(bank_df)


def test_each_name_gets_distinct_pseudonym_and_other_text_is_preserved(spark):
    cases = {
        ("PMT FROM ANN LEE FOR WINE", "thanks Ann Lee."): (
            "PMT FROM #0 FOR WINE",
            "thanks #0.",
        ),
        ("PMT FROM JO KIM 12 PAYMENT TO BOB RAY", "Bob  Ray, Jo Kim"): (
            "PMT FROM #1 12 PAYMENT TO #2",
            "#2, #1",
        ),
        ("DEPOSIT", "refund to Maria Lopez, wine"): ("DEPOSIT", "refund to #3, wine"),
        ("TRANSFER FROM SAVINGS", "from  savings"): (
            "TRANSFER FROM SAVINGS",
            "from  savings",
        ),
        ("PMT TO AL WU AND J.R. DE VOS", "Payment from Venmo"): (
            "PMT TO #4 AND #5",
            "Payment from Venmo",
        ),
        ("ZELLE  INSTANT  PMT  FROM  ANN  LEE", None): (
            "ZELLE  INSTANT  PMT  FROM  #0",
            None,
        ),
    }
    columns = "bank_amount bank_transaction bank_transaction_name bank_memo"
    credits = ((amount, "CREDIT", *line) for amount, line in enumerate(cases))
    bank_df = make_table_from_tuples(spark, "bank_transactions", columns, *credits)
    scrubbed_df = scrub_payer_names(bank_df, SALT)
    pseudonym_indexes = {}

    def replace_with_index(match: re.Match) -> str:
        return f"#{pseudonym_indexes.setdefault(match[0], len(pseudonym_indexes))}"

    def normalize_pseudonyms(text: str | None) -> str | None:
        return text and re.sub(r"PAYER-\w+", replace_with_index, text)

    assert [
        tuple(map(normalize_pseudonyms, row[2:])) for row in shown(scrubbed_df, columns)
    ] == [*cases.values()]
    assert get_bank_labels(scrubbed_df) == get_bank_labels(bank_df)


def test_lines_are_unchanged_when_no_names_are_found(spark):
    lines = [("DEPOSIT", "cash  float"), ("", None)]
    bank_df = make_table_from_tuples(
        spark, "bank_transactions", "bank_transaction_name bank_memo", *lines
    )
    assert shown(scrub_payer_names(bank_df, SALT)) == [
        (*row, None, 0) for row in shown(bank_df)
    ]


def shuffled_rows(rows) -> int:
    rows.toArrow()
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_query_plan(rows))
    return round(sum(map(float, counts)))


def test_lines_without_names_skip_shuffle_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch
):
    names = [
        "T",
        *(
            f"T{a}{b}ra L{'e' * n}"
            for a, b, n in product("aeiou", "lmnrs", range(1, 13))
        ),
    ]
    pii_lines = [(f"PMT FROM {name.upper()}", f"wine for {name}") for name in names]
    non_pii_lines = [
        ("DEPOSIT", f"Talra Ridge tasting, two tickets to the tour {n}")
        for n in range(2000)
    ]
    bank_df = make_table_from_tuples(
        spark,
        "bank_transactions",
        "bank_transaction_name bank_memo",
        *pii_lines,
        *non_pii_lines * 5,
    )
    bank_df = bank_df.coalesce(2)
    expected = shown(scrub_payer_names(bank_df, SALT))
    assert Counter(row[-1] for row in expected) == {
        2: len(pii_lines),
        0: 5 * len(non_pii_lines),
    }

    materialized_dfs = []
    original_init = MaterializedLookup.__init__

    def spy_init(lookup, rows):
        materialized_dfs.append(rows)
        original_init(lookup, rows)

    monkeypatch.setattr(MaterializedLookup, "__init__", spy_init)
    with configured(
        spark, NO_BROADCAST_CONF | {BROADCAST_ROWS_SETTING: str(len(names) - 1)}
    ):
        scrubbed_df = scrub_payer_names(bank_df, SALT)
        assert shown(scrubbed_df) == expected
        assert (
            len(non_pii_lines)
            < sum(map(shuffled_rows, materialized_dfs))
            < 5 * len(non_pii_lines)
        )
        assert len(pii_lines) < shuffled_rows(scrubbed_df) < len(non_pii_lines)


def test_transfer_names_are_removed_from_descriptions_and_memos(spark, small):
    transfers = read_input(spark, small, "bank_transfers")
    scrubbed_df = privacy.scrub_transfer_names(spark, small)
    assert get_bank_labels(scrubbed_df) == get_bank_labels(transfers)
    name = "bank_transaction_name"
    full_name_pattern = r"(?!CUSTOMER)([^\W\d]+ [^\W\d]+)$"
    descriptions = "\n".join(filter(None, (text for text, in shown(transfers, name))))
    payer_names = set(
        re.findall(f"PMT FROM {full_name_pattern}", descriptions, re.MULTILINE)
    )
    scrubbed_text = str(shown(scrubbed_df, "bank_transaction_name bank_memo")).upper()
    assert len(payer_names) > 100 and not [
        name for name in payer_names if name in scrubbed_text
    ]


def test_scrubbing_removes_rare_words_and_preserves_labels(spark, small):
    bank_df = read_input(spark, small, "bank_transactions")
    scrubbed_df = privacy.scrub_payer_names(spark, small)
    assert get_bank_labels(scrubbed_df) == get_bank_labels(bank_df)

    def count_distinct_words(rows) -> int:
        text = F.regexp_replace(F.upper("bank_transaction_name"), r"PAYER-\w+", "")
        return rows.select(F.explode(F.split(text, r"\P{L}+"))).distinct().count()

    assert count_distinct_words(scrubbed_df) < 60 < 500 < count_distinct_words(bank_df)
