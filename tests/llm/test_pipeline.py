"""End-to-end pipeline tests. The documents and the email address are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tallyhouse.llm.queries import load_word_encoder
from tallyhouse.sources.scratch import spill
from tests.llm.corpus import random_text, make_df, with_conflicting_columns, words

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_transforms_edge_case_documents(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 80) for _ in range(30)]
    clean_rows = [(i, text, "aa", f"s{i % 3}") for i, text in enumerate(texts)]
    clean_rows += [
        (30, random_text(rng, 5000), None, None),
        (None, random_text(rng, 9), "aa", "s0"),
    ]
    pii_row = (31, f"{random_text(rng, 20)} me@example.org", "aa", "s0")
    duplicates = [
        clean_rows[0],
        (32, texts[1], "aa", "s1"),
        (33, f"{texts[2]} more", "aa", None),
    ]
    no_language_rows = [
        (34, None, None, None),
        (35, "", "aa", "s0"),
        (36, "12 + 34", "aa", "s0"),
    ]
    input_df = make_df(
        spark, DOCS_SCHEMA, [*clean_rows, pii_row, *duplicates, *no_language_rows]
    )
    docs_df = with_conflicting_columns(
        input_df.withColumn("n_chars", F.length("text").cast("long"))
    )

    results, expected_dtypes = [], docs_df.dtypes
    for _, stage in STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = spill(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    filtered, deduped, sanitised, mixed, packed = results

    assert Counter(row[:4] for row in filtered) == Counter(
        [*clean_rows, pii_row, *duplicates]
    )
    assert Counter(row[:4] for row in deduped) == Counter([*clean_rows, pii_row])
    masked_row = (31, pii_row[1].replace("me@example.org", "[EMAIL]"), "aa", "s0")
    assert Counter(row[:4] for row in sanitised) == Counter([*clean_rows, masked_row])
    words_before, words_after = (
        sum(len(words(row.text)) for row in rows) for rows in (sanitised, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    assert all(row.n_chars == len(row.text) for row in sanitised + mixed)
    token_ids = load_word_encoder(id_bytes=2).encode(
        [row.text.encode() for row in mixed]
    )
    assert Counter(b"".join(row.ids for row in packed)) == Counter(b"".join(token_ids))


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, DOCS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
