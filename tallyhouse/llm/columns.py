"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` reads it per array element."""
    return F.transform(F.array(value), func)[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of an integer array by recursive doubling, avoiding quadratic appends."""

    def add_shifted(sums: Column, step: Column) -> Column:
        zeros = F.array_repeat(F.lit(0), F.pow(2, step).cast("int"))
        shifted = F.slice(F.concat(zeros, sums), 1, F.size(sums))
        return F.zip_with(sums, shifted, lambda x, y: x + y)

    def build_steps(values: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    return bind_once(
        numbers, lambda values: F.aggregate(build_steps(values), values, add_shifted)
    )


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with temporary columns."""
    return F.struct(df["*"]).alias("row")
