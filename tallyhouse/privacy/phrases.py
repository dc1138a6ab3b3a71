"""Find and replace a list of phrases in free text.

Matching is case-insensitive, leftmost-longest and non-overlapping. Scanning resumes after each
match, so replacement text is never matched.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import cache
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_case, is_blank, count_char
from tallyhouse.operators.sieve import BloomFilteredTable
from tallyhouse.sources.scratch import MaterializedLookup

MASK = "[MASKED]"
MAX_PATTERN_TERMS = 5000
_PREFIX_LENGTHS = (8, 4, 2, 1)


class TermMasker:
    """Masks occurrences of the term_text values in `terms`, including inside words.

    Up to `max_pattern_terms` terms are compiled into a single regex, which avoids a shuffle. Larger
    lists are joined against the text. Both strategies use `fold_case` and give the same result.
    """

    def __init__(self, terms: DataFrame, max_pattern_terms: int = MAX_PATTERN_TERMS):
        non_blank_df = terms.filter(~is_blank("term_text"))
        phrases_df = non_blank_df.select(
            fold_case("term_text").alias("phrase")
        ).distinct()
        collected_phrases = [
            row.phrase for row in phrases_df.take(max_pattern_terms + 1)
        ]
        self._pattern = self._book = None
        if len(collected_phrases) <= max_pattern_terms:
            self._pattern = (
                _build_trie_pattern(
                    collected_phrases, _get_case_variants(terms.sparkSession)
                )
                or "(?!)"
            )
        else:
            self._book = PhraseIndex(phrases_df.withColumn("replacement", F.lit(MASK)))

    def mask(self, df: DataFrame, column: str) -> DataFrame:
        """Mask the terms in `column` and add the match count as `replacements`."""
        if self._book:
            return self._book.replace(df, column)
        # Counting masks is much cheaper than a second regex scan, but only works if the input has no "[".
        replacement_count = F.when(
            F.col(column).contains(MASK[0]),
            F.regexp_count(column, F.lit(self._pattern)),
        ).otherwise(count_char(F.col("_masked"), MASK[0]))
        return (
            df.withColumn("_masked", F.regexp_replace(column, self._pattern, MASK))
            .withColumns(
                {
                    column: F.col("_masked"),
                    "replacements": F.zeroifnull(replacement_count),
                }
            )
            .drop("_masked")
        )


class PhraseIndex:
    """Prefix index over a (phrase, replacement) table of any size.

    Phrases must be distinct and case-folded. Each text position is joined on its prefix to get
    candidate phrase lengths, then on the full substring of each length. This avoids a many-to-many
    join on common first words. If the table is too large to broadcast, only the likely matches and
    the rows they change are shuffled.
    """

    def __init__(self, phrases_df: DataFrame):
        self._phrases = BloomFilteredTable(phrases_df, "phrase")
        # Every text position joins the prefix index, so shorten prefixes until it can be broadcast.
        for max_prefix_length in _PREFIX_LENGTHS:
            prefix_index = MaterializedLookup(
                _build_prefix_index(self._phrases.rows, max_prefix_length)
            )
            if prefix_index.is_small:
                break
        self._heads = prefix_index.for_join
        [self._widths] = prefix_index.rows.agg(F.collect_set(F.length("head"))).first()

    def replace(
        self, df: DataFrame, column: str, whole_words: bool = False
    ) -> DataFrame:
        """Replace the phrases in `column` and add the match count as `replacements`."""
        return self.replace_in_each(df, {column: "replacements"}, whole_words)

    def replace_in_each(
        self, df: DataFrame, count_columns: Mapping[str, str], whole_words: bool = False
    ) -> DataFrame:
        """Replace phrases in several columns; `count_columns` maps each to its output count column."""
        result_df = df
        for column, count_column in count_columns.items():
            changed_texts = BloomFilteredTable(
                self._changed_texts(df, column, whole_words), column
            )
            joined_df = changed_texts.left_join_to(result_df)
            result_df = joined_df.withColumn(
                column, F.coalesce("_new.text", column)
            ).select(
                *result_df.columns, F.zeroifnull("_new.replaced").alias(count_column)
            )
        return result_df

    def _changed_texts(
        self, df: DataFrame, column: str, whole_words: bool
    ) -> DataFrame:
        """Return the distinct `column` values containing a phrase, with a `_new` (text, replaced) struct."""
        text, folded, start, length = map(F.col, ("text", "folded", "start", "length"))
        candidates_df = (
            df.select(F.col(column).alias("text"))
            .filter(F.length(text) > 0)
            .distinct()
            .withColumns({"folded": fold_case(text), "last": F.length(text)})
            .withColumn("start", F.explode(F.sequence(F.lit(1), "last")))
            .withColumn("width", F.explode(F.lit(self._widths).cast("array<int>")))
            .filter(start + F.col("width") - 1 <= F.col("last"))
            .withColumn("head", F.substring(folded, start, F.col("width")))
            .join(self._heads, "head")
            .filter(start + length - 1 <= F.col("last"))
        )
        if whole_words:
            is_whole_word = ~_is_letter(text, start - 1) & ~_is_letter(
                text, start + length
            )
            candidates_df = candidates_df.filter(is_whole_word)
        phrase = F.substring(folded, start, length).alias("phrase")
        matches_df = self._phrases.inner_join_to(
            candidates_df.select(text, start, length, phrase)
        )

        # Each text has at most one match per position and phrase length.
        sorted_matches = F.sort_array(
            F.collect_list(
                F.struct(start, (-length).alias("minus_length"), "replacement")
            )
        )
        replaced_df = matches_df.groupBy(text).agg(
            _replace_matches(text, sorted_matches).alias("_new")
        )
        return replaced_df.toDF(column, "_new")


def _build_prefix_index(phrases_df: DataFrame, max_prefix_length: int) -> DataFrame:
    """Return the distinct pairs of phrase prefix (`head`) and phrase `length`.

    Prefix length is chosen per phrase, so a short phrase does not shorten other phrases' prefixes.
    """
    length = F.length("phrase")
    prefix_length = F.coalesce(
        *(F.when(length >= n, n) for n in _PREFIX_LENGTHS if n <= max_prefix_length)
    )
    return (
        phrases_df.select(F.substring("phrase", 1, prefix_length), length)
        .toDF("head", "length")
        .distinct()
    )


def _is_letter(text: Column, position: Column) -> Column:
    return (position > 0) & F.substring(text, position, 1).rlike(r"\p{L}")


def _replace_matches(text: Column, matches: Column) -> Column:
    """Return the new text and replacement count, skipping matches that overlap an earlier replacement."""

    def build_state(
        output: Column, position: Column, replacement_count: Column
    ) -> Column:
        return F.struct(
            output.alias("text"),
            position.alias("next"),
            replacement_count.alias("replaced"),
        )

    def apply_match(acc: Column, match: Column) -> Column:
        gap = F.substring(text, acc.next, match.start - acc.next)
        next_state = build_state(
            F.concat(acc.text, gap, match.replacement),
            match.start - match.minus_length,
            acc.replaced + 1,
        )
        return F.when(match.start >= acc.next, next_state).otherwise(acc)

    def append_remainder(acc: Column) -> Column:
        return acc.withField("text", F.concat(acc.text, F.substr(text, acc.next)))

    return F.aggregate(
        matches,
        build_state(F.lit(""), F.lit(1), F.lit(0)),
        apply_match,
        append_remainder,
    )


@cache
def _get_case_variants(spark: SparkSession) -> dict[str, str]:
    """Map each case-folded letter to the other characters that Spark folds to it."""
    characters = "".join(
        chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000
    )
    [folded] = (
        spark.range(1).select(fold_case(F.lit(characters)).alias("folded")).first()
    )
    case_variants = defaultdict(str)
    for char, folded_char in zip(characters, folded, strict=True):
        if char != folded_char:
            case_variants[folded_char] += char
    return dict(case_variants)


def _build_trie_pattern(
    phrases: Collection[str], case_variants: Mapping[str, str]
) -> str:
    """Build a trie-based Java regex that matches the longest phrase, scanning shared prefixes once."""

    def build_char_class(letter: str) -> str:
        variants = letter + case_variants.get(letter, "")
        return "[" + "".join(f"\\x{{{ord(variant):x}}}" for variant in variants) + "]"

    branches = []
    for _, group in groupby(
        sorted(filter(None, phrases)), key=lambda phrase: phrase[0]
    ):
        group = list(group)
        prefix = commonprefix(group)
        suffix_pattern = _build_trie_pattern(
            [phrase[len(prefix) :] for phrase in group], case_variants
        )
        branches.append("".join(map(build_char_class, prefix)) + suffix_pattern)
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)})" + ("?" if "" in phrases else "")
