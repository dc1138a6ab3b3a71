"""Rule-based document quality filtering, using only built-in DataFrame functions.

The texts are scanned once to store each document's metrics and a bitmask of failed rules. Policies
and ablations are bitwise operations on that narrow table, so changing them requires no rescan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import WORD_PATTERN, bind_once, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """A rule that fails when `condition`, a SQL predicate on the metrics, is true.

    Never reuse a `bit`.
    """

    bit: int
    name: str
    condition: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


TOO_SHORT = QualityRule(0, "too_short", "n_words < 50")
REPEATED_WORDS = QualityRule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words")
HIGH_SYMBOL_RATIO = QualityRule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words")
REPEATED_LINES = QualityRule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines")
WORD_LENGTH_OUT_OF_RANGE = QualityRule(
    4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
)
LOW_LETTER_RATIO = QualityRule(5, "few_letters", "100 * n_letters < 60 * word_chars")
HIGH_UPPERCASE_RATIO = QualityRule(6, "shouting", "100 * n_capitals > 50 * n_letters")

RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    HIGH_SYMBOL_RATIO,
    REPEATED_LINES,
    WORD_LENGTH_OUT_OF_RANGE,
    LOW_LETTER_RATIO,
    HIGH_UPPERCASE_RATIO,
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return _rules_bitmask(self.rules)

    def broken(self) -> Column:
        """Return a row's failure bitmask under this policy. Raises if a rule was not evaluated."""
        is_evaluated = F.col("evaluated").bitwiseAND(self.mask) == self.mask
        error = F.raise_error(
            f"policy {self.version} needs a rule that this ledger does not hold"
        )
        return F.when(is_evaluated, F.col("failures").bitwiseAND(self.mask)).otherwise(
            error
        )


BASE_POLICY = QualityPolicy(1, (TOO_SHORT, REPEATED_WORDS))
CURRENT_POLICY = QualityPolicy(2, RULES)


def evaluate_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return doc_id, quality metrics and rule bitmasks for each row, including duplicates.

    `evaluated` has a bit set for every rule in `rules`, and `failures` for every failed rule. Null
    text is treated as empty, so all its metrics are 0. No shuffle is required. The metrics count:

    n_words, word_chars    words, and the code points in them
    n_symbols              characters matching `SYMBOL_PATTERN`
    n_lines, n_dup_lines   lines containing a word, and those that duplicate an earlier line
    n_repeat_words         words covered by a trigram that occurs more than once
    n_letters, n_capitals  letters, and uppercase letters
    """
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = docs.select("doc_id", text, split_words(text), lines)
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_ngrams(F.col("words"), 3),
        "n_letters": F.length(F.regexp_replace("text", r"\P{L}+", "")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    doc_metrics = parsed.toDF("doc_id", "text", "words", "lines").select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    failure_bits = (
        F.when(F.expr(rule.condition), rule.mask).otherwise(0) for rule in rules
    )
    failures = reduce(Column.bitwiseOR, failure_bits, F.lit(0).cast("long"))
    return doc_metrics.withColumns(
        {"evaluated": F.lit(_rules_bitmask(rules)).cast("long"), "failures": failures}
    )


def apply_policy(
    results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that determined it to the rule results."""
    policy_columns = {
        "kept": policy.broken() == 0,
        "policy_version": F.lit(policy.version),
    }
    return results.withColumns(policy_columns)


def compute_rule_ablations(
    results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Measure how much data each rule in a policy filters out. Empty input returns no rows.

    `failed_*` counts the documents and words that fail the rule. `regained_*` counts those that
    fail only this rule and would be kept without it. `implied` is the bitmask of other rules that
    fail whenever this one does, so a nonzero value means this rule is redundant. It is null if no
    document fails the rule.
    """
    counts_by_mask = results.groupBy(policy.broken().alias("broken")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.mask).cast("long").alias("mask"),
            )
            for rule in policy.rules
        )
    )
    failures, mask = F.col("broken"), F.col("mask")
    conditions = {
        "failed": failures.bitwiseAND(mask) != 0,
        "regained": failures == mask,
    }
    totals = (
        F.sum(F.when(condition, F.col(unit)).otherwise(0)).alias(f"{prefix}_{unit}")
        for prefix, condition in conditions.items()
        for unit in ("documents", "words")
    )
    implied = F.bit_and(F.when(conditions["failed"], failures.bitwiseXOR(mask))).alias(
        "implied"
    )
    return (
        counts_by_mask.select("*", F.inline(rules))
        .groupBy("rule")
        .agg(*totals, implied)
    )


def _rules_bitmask(rules: Sequence[QualityRule]) -> int:
    return sum({rule.mask for rule in rules})


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent, so this is O(n log n) in the number of words.
    """
    last_start = F.size(words) - ngram_size

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(ngram_size))
        )
        return F.struct(ngram.alias("run"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(ngrams, index - 1)
            next_ngram = F.get(ngrams, index + 1)
            return (ngram["run"] == prev_ngram["run"]) | (
                ngram["run"] == next_ngram["run"]
            )

        return F.filter(ngrams, is_duplicate)["start"]

    starts = bind_once(
        F.sort_array(F.transform(F.sequence(F.lit(0), last_start), build_ngram)),
        find_duplicate_starts,
    )
    covered = F.transform(
        starts, lambda start: F.array(*(start + i for i in range(ngram_size)))
    )
    return F.when(
        last_start > 0, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)
