"""Date arithmetic that is independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value that the source systems use for a missing date.
PLACEHOLDER_DATE = date(1900, 1, 1)
GRAINS = ("month", "quarter")


class DateRange(NamedTuple):
    """A date range, inclusive at both ends."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used in logs and load timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def to_month_index(date_col: Column | str) -> Column:
    """Return months since the start of year 0, so subtracting indexes gives calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def from_month_index(month_index: Column) -> Column:
    """Return the first day of the month that `to_month_index` maps to `month_index`."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )


def week_of_year_sunday_start(date_col: Column | str) -> Column:
    """Return the week of the year, where week 1 contains 1 January and weeks start on Sunday."""
    jan1_offset = F.dayofweek(F.trunc(date_col, "year")) - 1
    return F.ceil((F.dayofyear(date_col) + jan1_offset) / 7).cast("int")


def time_of_day(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as HH:mm:ss, rounded to the nearest second.

    Slices the string representation because `date_format` converts through the session time zone
    and shifts times that fall in a daylight-saving gap.
    """
    rounded_up = (timestamp + F.expr("INTERVAL 0.5 SECONDS")).cast("string")
    return F.substring(F.substring_index(rounded_up, " ", -1), 1, 8)


def explode_periods(date_col: Column | str, grains: Sequence[str] = GRAINS) -> Column:
    """Explode a date into one (grain, period_start) row per grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc(date_col, grain).alias("period_start")
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def within_months_sql(date_col: str, months: int, as_of: datetime | None) -> str:
    """Build a SQL predicate for dates starting at most `months` before `as_of` (None: query time).

    `as_of` is not truncated to a date, so the cut-off date is excluded at any time after midnight.
    """
    as_of_sql = (
        "localtimestamp()"
        if as_of is None
        else f"TIMESTAMP_NTZ '{as_of.isoformat(' ')}'"
    )
    return (
        f"CAST({date_col} AS TIMESTAMP_NTZ) >= {as_of_sql} - INTERVAL {months:d} MONTHS"
    )


def within_months(date_col: str, months: int, as_of: datetime | None) -> Column:
    """Return `within_months_sql` as a column that is false, not null, for a null date."""
    return F.coalesce(F.expr(within_months_sql(date_col, months, as_of)), F.lit(False))
