"""String helpers. Warehouse text comparisons ignore case and trailing spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps lower-case variants, such as the micro sign or final sigma, to their canonical form.
_CASE_FOLD_MAP = {
    letter: letter.upper().lower()
    for letter in map(chr, range(0x2000))
    if len(letter.upper()) == 1 and letter.upper().lower() != letter.lower()
}
# Upper-case letters whose lower-case form is longer or context-dependent.
_CASE_FOLD_MAP |= {"İ": "i", "Σ": "σ"}


def normalize_text_key(text: Column | str) -> Column:
    """Right-trim and upper-case a code or label for comparison, grouping and display."""
    return F.upper(F.rtrim(text))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or all-space text. The result is never null."""
    return F.coalesce(F.rtrim(text) == "", F.lit(True))


def fold_case(text: Column | str) -> Column:
    """Case-fold text to one lower-case form per letter, preserving character offsets."""
    return F.lower(
        F.translate(text, "".join(_CASE_FOLD_MAP), "".join(_CASE_FOLD_MAP.values()))
    )


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of a single ASCII character in `text`."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def sql_string_literal(text: str) -> str:
    """Quote `text` as a Spark SQL string literal. Also escapes braces, which mark placeholders."""
    return "'" + "".join(f"\\u{ord(c):04x}" if c in "\\'{}" else c for c in text) + "'"
