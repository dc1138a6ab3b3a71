"""Tests for CSV line validation and parsing. All lines, including malformed ones, are synthetic."""

import math
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.patterns import value_pattern
from tallyhouse.operators.feeds import (
    build_file_report,
    validate_lines,
    rejected_lines,
    parse_valid_lines,
)
from tallyhouse.session import configured
from tallyhouse.sources.deliveries import read_csv_folder
from tallyhouse.sources.schemas import DATE, FEED_SCHEMAS
from tests.support import assert_same_rows, make_table_from_tuples, shown

LINE_COLUMNS = "feed_name file_name line_no line_text"

EDGE_CASE_VALUES = {
    "integer": "0 -0 007 2147483647 2147483648 -2147483648 -2147483649 2147483599 1999999999 "
    "00000000002147483647 +1 1.0 1e3 ١٢ - 1- 99999999999",
    "long": "1 9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809 "
    "9223372036854775799 9300000000000000000 0x10",
    "decimal": "1 -1.005 1.004 0.125 9999999999.99 9999999999.994 9999999999.995 -9999999999.995 "
    f"10000000000 0009999999998.999 1. .5 1e2 $5 0.{'3' * 60} {'0' * 60}1.5",
    "double": "0.25 -3 12.5000 .5 1e-3 NaN Infinity 50% 1d "
    f"{10**308} {2**1024 - 2**970 - 1}.9 {2**1024 - 2**970} -{18 * 10**307} {10**309}",
    "date": "2024-02-29 2023-02-29 1900-02-29 2000-02-29 2024-04-31 2024-12-31 2024-13-01 "
    "0000-01-01 0001-01-01 9999-12-31 2024-1-01 01/02/2024 2024-01-01T",
    "timestamp_ntz": "2024-03-10_02:30:00 2024-05-01_23:59:59.999999 2024-05-01_09:30:15.5 "
    "2024-05-01_24:00:00 2024-05-01_10:60:00 2024-05-01_10:00:60 2024-05-01_10:00:00.1234567 "
    "2024-05-01 2024-05-01T10:00:00 2024-02-30_10:00:00 2024-05-01_10:00:00Z",
}


def reference_parse_field(text: str, data_type):
    """Parse a field, raising ValueError with the rejection reason if it is invalid."""
    type_name = data_type.typeName()
    if text == "":
        return None
    if type_name == "varchar":
        if len(text) > data_type.length:
            raise ValueError("too_long")
        return text
    patterns = {
        "integer": r"-?\d+",
        "long": r"-?\d+",
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp_ntz": r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?",
    }
    if not re.fullmatch(patterns.get(type_name, r"-?\d+(\.\d+)?"), text, re.ASCII):
        raise ValueError("bad_value")
    if type_name in ("date", "timestamp_ntz"):
        try:
            return (date if type_name == "date" else datetime).fromisoformat(text)
        except ValueError:
            raise ValueError("bad_value") from None
    if type_name == "double":
        value = float(text)
        in_range = math.isfinite(value)
    elif type_name == "decimal":
        with localcontext(prec=200):
            value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        in_range = abs(value) < 10**10
    else:
        value = int(text)
        limit = 2 ** (31 if type_name == "integer" else 63)
        in_range = -limit <= value < limit
    if not in_range:
        raise ValueError("bad_value")
    return value


def reference_validate_line(feed: str, line: str) -> tuple[tuple | None, tuple | None]:
    """Return (parsed row, None) for a valid line, or (None, (reason, column)) otherwise."""
    raw_values = line.removesuffix("\r").split(",")
    row = []
    if len(raw_values) != len(FEED_SCHEMAS[feed]):
        return None, ("field_count", None)
    for text, field in zip(raw_values, FEED_SCHEMAS[feed], strict=True):
        try:
            row.append(reference_parse_field(text, field.dataType))
        except ValueError as error:
            return None, (str(error), field.name)
    return tuple(row), None


def random_line(feed: str, rng: random.Random) -> str:
    def random_value(data_type) -> str:
        if rng.random() > 2 / len(FEED_SCHEMAS[feed]):
            return ""
        if data_type.typeName() == "varchar":
            return rng.choice('aé🍇 "\\\r') * (
                data_type.length + rng.choice([-1, 0, 1])
            )
        return rng.choice(
            EDGE_CASE_VALUES[data_type.typeName()].split() + ["_1"]
        ).replace("_", " ")

    line = ",".join(random_value(field.dataType) for field in FEED_SCHEMAS[feed])
    return rng.choice(
        [line] * 8 + [line + "\r", line + "\r\r", line + ",", line[:-3], ""]
    )


@pytest.mark.parametrize("feed", FEED_SCHEMAS)
def test_validation_and_parsing_match_reference(spark, feed):
    rng = random.Random(feed)
    line_texts = dict(enumerate((random_line(feed, rng) for _ in range(4000)), start=2))
    lines = make_table_from_tuples(
        spark,
        "feed_lines",
        LINE_COLUMNS,
        *((feed, "f.csv", *line) for line in line_texts.items()),
    )
    reference_results = {
        line_no: reference_validate_line(feed, text)
        for line_no, text in line_texts.items()
    }

    expected_valid = [row for row, _ in reference_results.values() if row]
    expected_rejected = [
        (line_no, *error, line_texts[line_no])
        for line_no, (_, error) in reference_results.items()
        if error
    ]
    assert len(expected_valid) > 500 and len(expected_rejected) > 500
    assert_same_rows(
        parse_valid_lines(validate_lines(lines), feed).collect(), expected_valid
    )
    assert (
        shown(
            rejected_lines(validate_lines(lines)), "line_no reason bad_column line_text"
        )
        == expected_rejected
    )


def test_date_pattern_matches_exactly_the_valid_dates(spark):
    date_parts = "id DIV 462 + 1, id DIV 33 % 14, id % 33"
    candidates = spark.range(2400 * 462).selectExpr(
        f"format_string('%04d-%02d-%02d', {date_parts}) AS text"
    )
    matches = F.col("text").rlike(rf"\A{value_pattern(DATE)}\z")
    assert candidates.filter(matches).count() == date(2400, 12, 31).toordinal()
    assert candidates.filter(
        matches & F.col("text").try_cast("date").isNull()
    ).isEmpty()


def test_file_fails_only_above_ten_rejected_lines(spark):
    def make_file_rows(
        name: str, valid_count: int, invalid_count: int, feed: str = "facebook_data"
    ) -> list[tuple]:
        line_texts = (
            ["any header"]
            + ["2024-01-01,1,2,3,4,5"] * valid_count
            + ["oops"] * invalid_count
        )
        return [(feed, name, *line) for line in enumerate(line_texts, start=1)]

    rows = (
        make_file_rows("ten", 2, 10)
        + make_file_rows("eleven", 2, 11)
        + make_file_rows("bare", 0, 0)
    )
    lines = make_table_from_tuples(
        spark,
        "feed_lines",
        LINE_COLUMNS,
        *rows,
        *make_file_rows("other", 1, 1, feed="Facebook_Data"),
    )
    report = build_file_report(validate_lines(lines))
    assert shown(report.drop("feed_name")) == [
        ("bare", 0, 0, 0, "loaded"),
        ("eleven", 13, 11, 0, "failed"),
        ("ten", 12, 10, 2, "loaded"),
    ]


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    folder = tmp_path / "a delivery"
    files = {
        "bank_transactions_1.csv": [f"line {n} " + "é" * (n % 40) for n in range(3000)],
        "order_details [a+b%].csv": ["header\r", "", "a\rb\r", "🍇"],
        "order_details/day=1/part-0": ["header", "nested"],
        "order_details/day=2/part-0": ["header"],
    }
    for name, lines in {
        **files,
        "notes.csv": ["x"],
        "facebook_data.bak": ["x"],
    }.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("\n".join(lines).encode("utf-8-sig"))

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        actual = read_csv_folder(spark, str(folder))
    assert shown(actual) == sorted(
        (re.match("|".join(FEED_SCHEMAS), name)[0], name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    )


def test_folder_without_feed_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, str(tmp_path))
