"""Redact personal names from bank transaction descriptions and memos."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import salted_hash
from tallyhouse.functions.text import fold_case
from tallyhouse.operators.revenue import STANDARD_RULES, BankRules, DescriptionMatcher
from tallyhouse.privacy.phrases import PhraseIndex

# Patterns that precede a counterparty name. CUSTOMER on its own is not treated as a name.
NAME_PREFIXES = (
    r"(?:PMT|PAYMENT|TRANSFER|REFUND) (?:FROM|TO)(?: CUSTOMER\b)?",
    r"(?:INCOMING|OUTGOING) WIRE",
    r"CARD PURCHASE",
)
# Additional name prefixes found in free-text memos.
MEMO_NAME_PREFIXES = (
    r"THANKS,?",
    r"THANK YOU,?",
    r"PAID (?:BY|TO)",
    r"PICKUP",
    r"CALL",
    r"ATTN:?",
)
# Words that terminate a name or appear instead of one: common stopwords, banking terms, account
# types, and payment services.
NAME_STOPWORDS = (
    "AND AT BY FOR FROM IN MY OF ON OUR RE REF THE TO VIA WITH YOU",
    "CARD CASH CHECK DEPOSIT FEE INCOMING INVOICE OUTGOING PAYMENT PMT REFUND THANKS TRANSFER",
    "ACCOUNT ACCT CHECKING CREDIT LOAN PAYROLL SAVINGS",
    "AIRBNB BANKCARD CASHAPP EVENTBRITE PAYPAL SQUARE VENMO VRBO ZELLE",
)

_NAME_WORD_PATTERN = (
    rf"(?!(?:{'|'.join(' '.join(NAME_STOPWORDS).split())})(?![\p{{L}}\p{{M}}'’-]))"
    r"(?>(?:(?:JR|SR|DR|MRS?|MS|ST|\p{L})\.)++|\p{L}[\p{L}\p{M}'’-]*+)"
)
_DESCRIPTION = "bank_transaction_name"
_MEMO = "bank_memo"
_PLACEHOLDER_PATTERN = "PAYER-[0-9a-f]{16}"


def scrub_payer_names(
    bank_df: DataFrame, salt: str, rules: BankRules = STANDARD_RULES
) -> DataFrame:
    """Replace names in bank transactions with placeholders and add payer_id and names_replaced.

    Names are detected by their prefix, then replaced across all descriptions and memos. A name
    that never follows a known prefix is missed. Each name maps to the same placeholder everywhere,
    and payer_id is the first placeholder in the description, so transactions can still be grouped
    by payer. Classification under `rules` is unchanged.
    """
    extracted_names = F.concat(
        # Only bank descriptions use "LAST, FIRST"; in a memo a comma ends the name.
        _extract_names(_DESCRIPTION, NAME_PREFIXES, between=",? "),
        _extract_names(_MEMO, NAME_PREFIXES + MEMO_NAME_PREFIXES, between=" "),
    )
    names_df = bank_df.select(F.explode(extracted_names).alias("name")).select(
        fold_case("name").alias("phrase")
    )
    digest = salted_hash(salt, "payer", F.col("phrase"))
    placeholder = F.concat(F.lit("PAYER-"), F.substring(digest, 1, 16))
    name_index = PhraseIndex(names_df.distinct().withColumn("replacement", placeholder))

    text_columns = (_DESCRIPTION, _MEMO)
    normalized_df = bank_df.withColumns(
        {f"_{column}": _collapse_spaces(column) for column in text_columns}
    )
    count_columns = {f"_{column}": f"_names_in_{column}" for column in text_columns}
    replaced_df = name_index.replace_in_each(
        normalized_df, count_columns, whole_words=True
    )

    original = F.col(_DESCRIPTION)
    masked = F.col(f"_{_DESCRIPTION}")
    exact_matcher = DescriptionMatcher(
        equals=sum((matcher.equals for matcher in rules.wordings()), ())
    )
    is_exact_match = exact_matcher.matches(F.upper(original))
    description_name_count = F.when(is_exact_match, 0).otherwise(
        F.col(f"_names_in_{_DESCRIPTION}")
    )
    memo_name_count = F.col(f"_names_in_{_MEMO}")
    scrubbed = F.when(
        description_name_count > 0, _preserve_classification(masked, original, rules)
    )
    return replaced_df.withColumns(
        {
            _DESCRIPTION: scrubbed.otherwise(original),
            _MEMO: F.when(memo_name_count > 0, F.col(f"_{_MEMO}")).otherwise(
                F.col(_MEMO)
            ),
            "payer_id": F.when(
                description_name_count > 0,
                F.regexp_extract(masked, _PLACEHOLDER_PATTERN, 0),
            ),
            "names_replaced": description_name_count + memo_name_count,
        }
    ).select(*bank_df.columns, "payer_id", "names_replaced")


def _collapse_spaces(column: str) -> Column:
    return F.regexp_replace(column, " {2,}", " ")


def _extract_names(column: str, prefixes: Sequence[str], between: str) -> Column:
    """Extract names that follow a prefix, including further names chained with "and" or "&"."""
    prefix_pattern = rf"\b(?>{'|'.join(prefixes)})|\G(?!\A) (?:AND|&)"
    pattern = rf"(?iu)(?:{prefix_pattern}) ({_NAME_WORD_PATTERN}(?:{between}{_NAME_WORD_PATTERN})*+)"
    return F.regexp_extract_all(
        F.coalesce(_collapse_spaces(column), F.lit("")), F.lit(pattern), 1
    )


def _preserve_classification(
    scrubbed: Column, original: Column, rules: BankRules
) -> Column:
    """Adjust the scrubbed description to contain exactly the same rule phrases as the original.

    Phrases removed along with a name are appended. If collapsing spaces introduced a new match,
    spaces are doubled to break it.
    """
    phrases = [
        phrase.upper() for matcher in rules.wordings() for phrase in matcher.contains
    ]

    def find_phrases_only_in(text: Column, other: Column) -> list[Column]:
        return [
            F.when(
                F.upper(text).contains(phrase) & ~F.upper(other).contains(phrase),
                phrase,
            )
            for phrase in phrases
        ]

    has_new_match = F.concat_ws("", *find_phrases_only_in(scrubbed, original)) != ""
    double_spaced = F.replace(scrubbed, F.lit(" "), F.lit("  "))
    return F.when(
        has_new_match,
        F.concat_ws(
            " / ", double_spaced, *find_phrases_only_in(original, double_spaced)
        ),
    ).otherwise(F.concat_ws(" / ", scrubbed, *find_phrases_only_in(original, scrubbed)))
