"""Tokenization and feature hashing for text and categorical columns."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words and categories are each hashed into this many buckets. This bounds model size without
# dropping any words, however large the vocabulary is.
NUM_HASH_BUCKETS = 1 << 20


def word_tokens(title_col: str, detail_col: str) -> Column:
    """Return hashed word and symbol tokens from two text columns, ignoring digits.

    The first column is uppercased and the second lowercased to distinguish their words.
    """
    text = F.concat_ws(" ", F.upper(title_col), F.lower(detail_col))
    return _hash_tokens(
        F.regexp_extract_all(text, F.lit(r"\p{L}+|[%\p{So}]"), 0), "word"
    )


def category_tokens(**categories: Column) -> Column:
    """Return one hashed token per categorical column, treating null as a distinct value.

    Category tokens never collide with word tokens.
    """
    values = {f"{name}=": value.cast("string") for name, value in categories.items()}
    prefixed_values = (
        F.concat_ws("", F.lit(prefix), value) for prefix, value in values.items()
    )
    return _hash_tokens(F.array(*prefixed_values), "category")


def log2_bucket(value: Column | str) -> Column:
    """Return floor(log2(value)), or null if the value is not positive."""
    return F.floor(F.log2(value))


def build_token_vectorizer() -> CountVectorizer:
    """Build a vectorizer from `tokens` to binary `features`, one per token seen in training."""
    return CountVectorizer(
        inputCol="tokens",
        outputCol="features",
        vocabSize=2 * NUM_HASH_BUCKETS,
        binary=True,
    )


def _hash_tokens(tokens: Column, prefix: str) -> Column:
    return F.transform(
        tokens,
        lambda x: F.concat(F.lit(prefix), F.pmod(F.xxhash64(x), NUM_HASH_BUCKETS)),
    )
