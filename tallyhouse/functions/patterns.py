"""Java regexes that validate raw feed values for each column type.

Spark's casts accept spaces, plus signs, exponents and partial dates. Feeds must not use these, so
values are validated first. Any value that matches is guaranteed to cast.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
    VarcharType,
)

_MONTH_AND_DAY = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_DAY = rf"(?:(?!0000)\d{{4}}-(?:{_MONTH_AND_DAY})|{_LEAP_DAY})"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_FRACTION = r"(?:\.\d+)?"
# The smallest number that overflows when rounded to a double.
_DOUBLE_LIMIT = 2**1024 - 2**970


def value_pattern(data_type: DataType) -> str:
    """Return a regex matching exactly the non-empty CSV fields that are valid for `data_type`."""
    match data_type:
        case VarcharType(length=max_length):
            return f"[^,]{{1,{max_length}}}+"
        case IntegerType():
            return _integer_pattern(bits=32)
        case LongType():
            return _integer_pattern(bits=64)
        case DecimalType(precision=precision, scale=scale):
            integer_digits = precision - scale
            rounding_overflow = rf"0*9{{{integer_digits}}}\.9{{{scale}}}[5-9]"
            return rf"-?(?!{rounding_overflow})0*\d{{1,{integer_digits}}}{_FRACTION}"
        case DoubleType():
            return rf"-?0*(?:{_less_than_pattern(_DOUBLE_LIMIT)}){_FRACTION}"
        case DateType():
            return _DAY
        case TimestampNTZType():
            return f"{_DAY} {_TIME}"
    raise TypeError(f"a feed cannot have a column of type {data_type.simpleString()}")


def _integer_pattern(bits: int) -> str:
    limit = 2 ** (bits - 1)
    return f"-?0*(?:{_less_than_pattern(limit)})|-0*{limit}"


def _less_than_pattern(limit: int) -> str:
    return (
        rf"\d{{1,{len(str(limit)) - 1}}}|{_same_length_less_than_pattern(str(limit))}"
    )


def _same_length_less_than_pattern(digits: str) -> str:
    """Build the regex recursively: the first half is smaller, or equal with a smaller second half."""
    if not digits.strip("0"):
        return "(?!)"
    if len(digits) == 1:
        return f"[0-{int(digits) - 1}]"
    head = digits[: len(digits) // 2]
    tail = digits[len(digits) // 2 :]
    smaller_head = rf"{_same_length_less_than_pattern(head)}\d{{{len(tail)}}}"
    return f"(?:{smaller_head}|{head}{_same_length_less_than_pattern(tail)})"
