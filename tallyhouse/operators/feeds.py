"""Validate CSV lines against their feed's declared schema and parse the valid ones into rows.

The feeds have no quoting: every comma is a delimiter, nothing is trimmed and empty fields are null.
Each schema becomes one regex, so a line is validated in a single pass without being split.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import prevent_filter_pushdown
from tallyhouse.functions.patterns import value_pattern
from tallyhouse.functions.text import count_char
from tallyhouse.sources.schemas import BRONZE_SCHEMAS, FEED_SCHEMAS, STRING

MAX_BAD_LINES = 10
FILE_KEY = ["feed_name", "file_name"]
PARTITION_COLUMNS = ["feed_name", "is_fit"]
HEADER, FIT = "header", "fit"


def validate_lines(
    lines: DataFrame, feeds: Collection[str] = FEED_SCHEMAS
) -> DataFrame:
    """Validate the lines of `feeds`, adding an `outcome` and the first invalid column, if any.

    The outcome is header, fit, field_count, too_long (text over its maximum length) or bad_value.
    When stored partitioned by `PARTITION_COLUMNS`, the result can be reused by all the functions
    below without rerunning the regex.
    """

    def case_by_feed(build_expr: Callable[[str], Column]) -> Column:
        cases = (
            F.when(F.col("feed_name") == feed, build_expr(feed))
            for feed in feeds or FEED_SCHEMAS
        )
        return F.coalesce(*cases)

    fields = F.col("fields")
    field_errors = F.col("faults")
    valid_prefix = case_by_feed(
        lambda feed: F.regexp_extract(fields, _valid_prefix_pattern(feed), 0)
    )
    is_header = F.col("line_no") == 1
    field_count_matches = count_char(fields, ",") == F.size(field_errors)
    first_error = F.when(
        field_count_matches & ~is_header,
        F.get(field_errors, count_char(F.col("fit_part"), ",")),
    )
    outcome = F.when(is_header, HEADER).when(~field_count_matches, "field_count")
    return (
        lines.filter(F.col("feed_name").isin(list(feeds)))
        .withColumn("fields", _comma_terminated_line())
        .withColumns(
            {"fit_part": valid_prefix, "faults": case_by_feed(_field_error_lookup)}
        )
        .withColumn("fault", prevent_filter_pushdown(first_error))
        .withColumn("outcome", F.coalesce(outcome, "fault.reason", F.lit(FIT)))
        .select(*FILE_KEY, "line_no", "outcome", "fault.bad_column", "line_text")
        .withColumn("is_fit", F.col("outcome") == FIT)
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their outcome as the `reason`."""
    reason = F.col("outcome").alias("reason")
    return validated.filter(_is_invalid_line()).select(
        *FILE_KEY, "line_no", reason, "bad_column", "line_text"
    )


def build_file_report(
    validated: DataFrame, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Report line counts and status per file. A file with over `max_bad_lines` bad lines fails."""
    counts = validated.groupBy(*FILE_KEY).agg(
        F.count_if(F.col("outcome") != HEADER).alias("data_lines"),
        F.count_if(_is_invalid_line()).alias("bad_lines"),
    )
    is_failed = F.col("bad_lines") > max_bad_lines
    return counts.withColumns(
        {
            "loaded_rows": F.when(is_failed, 0).otherwise(
                F.col("data_lines") - F.col("bad_lines")
            ),
            "status": F.when(is_failed, "failed").otherwise("loaded"),
        }
    )


def exclude_failed_files(validated: DataFrame, report: DataFrame) -> DataFrame:
    return validated.join(
        report.filter(F.col("status") == "failed"), FILE_KEY, "left_anti"
    )


def parse_valid_lines(validated: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's valid lines into rows of its bronze table, mapping fields by position."""
    valid_lines = validated.filter((F.col("feed_name") == feed) & F.col("is_fit"))
    return valid_lines.select(
        F.split(_comma_terminated_line(), ",").alias("texts")
    ).selectExpr(
        *(
            f"CAST(nullif(texts[{index}], '') AS {field.dataType.simpleString()}) AS {field.name}"
            for index, field in enumerate(BRONZE_SCHEMAS[feed])
        )
    )


def _is_invalid_line() -> Column:
    return ~F.col("is_fit") & (F.col("outcome") != HEADER)


def _comma_terminated_line() -> Column:
    """Strip a line's trailing carriage return and append a comma, so every field ends with one."""
    stripped_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return F.expr(f"{stripped_sql} || ','")


def _field_patterns(feed: str) -> list[str]:
    """Build one regex per field and its comma. Atomic groups prevent backtracking on bad lines."""
    return [
        f"(?>(?:{value_pattern(field.dataType)}|),)" for field in FEED_SCHEMAS[feed]
    ]


def _valid_prefix_pattern(feed: str) -> str:
    return "".join(f"(?:{pattern}" for pattern in _field_patterns(feed)) + ")?" * len(
        FEED_SCHEMAS[feed]
    )


def _field_error_lookup(feed: str) -> Column:
    """Build an array of the reason and bad_column to report for each field if it fails first."""
    error_structs = (
        f"struct('{'too_long' if field.dataType == STRING else 'bad_value'}' AS reason, "
        f"'{field.name}' AS bad_column)"
        for field in BRONZE_SCHEMAS[feed]
    )
    return F.expr(f"array({', '.join(error_structs)})")
