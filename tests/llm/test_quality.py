import random

import pytest

from tallyhouse.llm import quality
from tallyhouse.llm.quality import (
    QualityPolicy,
    QualityRule,
    apply_policy,
    evaluate_quality_rules,
    compute_rule_ablations,
)
from tallyhouse.llm.queries import quality_verdicts, read_table
from tallyhouse.llm.specs import QUALITY_VERDICTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    random_text,
    uses_python_worker,
    stored,
    with_conflicting_columns,
)
from tests.support import shown


def test_verdicts_match_reference_sql_and_labels(spark, small):
    verdicts_df = quality_verdicts(spark, small)
    assert_matches_sql(
        verdicts_df, QUALITY_VERDICTS_SQL, documents=read_table(spark, small)
    )
    predictions = dict(shown(verdicts_df.filter("NOT base_failed"), "doc_id kept"))
    labels = [row for row in stored(small, "labels") if row["doc_id"] in predictions]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_verdicts_match_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"ab é#|\n\r\t🍇A", "a b c ", "\na b\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "ha " * 100_000, random_text(rng, 50_000)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, (None, "no id"), (0, texts[0]))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    verdicts_df = quality_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        verdicts_df, QUALITY_VERDICTS_SQL, documents=docs_df.select("doc_id", "text")
    )
    assert (
        compute_rule_ablations(evaluate_quality_rules(docs_df.limit(0))).collect() == []
    )


def test_quality_metrics_match_expected_values(spark):
    metrics_df = evaluate_quality_rules(
        documents(spark, ["a b c d\n \na b c É#\na b c d\n \n", "x x x x"])
    )
    columns = "n_words word_chars n_symbols n_lines n_dup_lines n_repeat_words n_letters n_capitals"
    assert shown(metrics_df, columns) == [
        (4, 4, 0, 1, 0, 4, 4, 0),
        (12, 13, 1, 3, 1, 11, 12, 1),
    ]
    assert not uses_python_worker(metrics_df)


def test_policies_and_ablations_use_only_precomputed_rule_results(spark):
    valid_text = random_text(random.Random(2), 60)
    texts = [valid_text, valid_text.upper(), "too short", "SHORT AND LOUD"]
    rules = (
        quality.TOO_SHORT,
        quality.HIGH_UPPERCASE_RATIO,
        QualityRule(40, "two_words", "n_words = 2"),
    )
    rule_results_df = evaluate_quality_rules(documents(spark, texts), rules)

    passed_df = apply_policy(rule_results_df, QualityPolicy(7, rules[:1])).filter(
        "kept"
    )
    assert shown(passed_df, "doc_id policy_version") == [(0, 7), (1, 7)]
    assert shown(compute_rule_ablations(rule_results_df, QualityPolicy(8, rules))) == [
        ("shouting", 2, 63, 1, 60, 0),
        ("too_short", 2, 5, 0, 0, 0),
        ("two_words", 1, 2, 0, 0, quality.TOO_SHORT.mask),
    ]
    with pytest.raises(Exception, match="does not hold"):
        apply_policy(rule_results_df).collect()
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_quality_rules(
            documents(spark, texts), [*rules, QualityRule(0, "again", "true")]
        )
