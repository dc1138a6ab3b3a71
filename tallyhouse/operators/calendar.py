"""The event calendar and date dimension. Their size depends on the calendar, not order volume."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import DateRange, week_of_year_sunday_start

CALENDAR_RANGE = DateRange(date(2018, 1, 1), date(2026, 12, 31))
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# New Year's Day, Independence Day and Christmas as (month, day), and the first year observed.
HOLIDAYS = ((1, 1), (7, 4), (12, 25))
FIRST_HOLIDAY_YEAR = 2021


def standard_holidays(date_range: DateRange = CALENDAR_RANGE) -> list[date]:
    years = range(FIRST_HOLIDAY_YEAR, date_range.last.year + 1)
    return [date(year, month, day) for year in years for month, day in HOLIDAYS]


def parse_event_calendar(raw_events: DataFrame) -> DataFrame:
    """Parse manually entered event dates. Anything but a valid month/day/year becomes null."""
    return raw_events.select(
        _parse_us_date("event_start_date"),
        _parse_us_date("event_end_date"),
        "special_event_name",
    )


def build_date_spine(
    spark: SparkSession, date_range: DateRange = CALENDAR_RANGE
) -> DataFrame:
    """Return one date_key row for each day in `date_range`."""
    offsets = spark.range(date_range.days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(date_range.first), F.col("id").cast("int")).alias("date_key")
    )


def event_days(events: DataFrame, date_range: DateRange = CALENDAR_RANGE) -> DataFrame:
    """Return the event count and top-ranked event (special_event) for each day with events.

    Events are ranked by earliest start, then by name. They are exploded to one row per day so that
    tagging is an equi-join on date rather than a range join.
    """
    start_date = F.greatest("event_start_date", F.lit(date_range.first))
    end_date = F.least("event_end_date", F.lit(date_range.last))
    daily_events = (
        events.select("event_start_date", "event_end_date", "special_event_name")
        .dropna()
        .filter(start_date <= end_date)
        .withColumn("date_key", F.explode(F.sequence(start_date, end_date)))
    )
    top_event = F.min(
        F.struct("event_start_date", "special_event_name")
    ).special_event_name
    return daily_events.groupBy("date_key").agg(
        F.count("*").alias("events"), top_event.alias("special_event")
    )


def contested_event_days(
    events: DataFrame, date_range: DateRange = CALENDAR_RANGE
) -> DataFrame:
    """Return the days with overlapping events, for the calendar's maintainer to resolve."""
    return event_days(events, date_range).filter(F.col("events") > 1)


def dim_date(
    events: DataFrame,
    date_range: DateRange = CALENDAR_RANGE,
    holidays: Collection[date] | None = None,
) -> DataFrame:
    """Build the date dimension: one row per day with calendar attributes and its special event.

    Weekdays are numbered from Monday, while weeks start on Sunday.
    """
    holidays = standard_holidays(date_range) if holidays is None else holidays
    day = F.col("date_key")
    season_index = (F.month(day) % 12 / 3).cast("int")
    date_spine = build_date_spine(events.sparkSession, date_range)
    return date_spine.join(
        F.broadcast(event_days(events, date_range)), "date_key", "left"
    ).select(
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month_num"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day"),
        F.date_format(day, "EEEE").alias("day_of_week_name"),
        (F.weekday(day) + 1).alias("day_of_week_num"),
        F.quarter(day).alias("quarter"),
        week_of_year_sunday_start(day).alias("week_num"),
        F.get(F.lit(list(SEASONS)), season_index).alias("season"),
        F.when(F.weekday(day) >= 5, "Yes").otherwise("No").alias("is_weekend"),
        day.isin(list(holidays)).alias("is_holiday"),
        "special_event",
    )


def _parse_us_date(col_name: str) -> Column:
    us_date_pattern = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
    iso_date = F.regexp_replace(col_name, us_date_pattern, "$3-$1-$2")
    return F.when(
        F.col(col_name).rlike(us_date_pattern), iso_date.try_cast("date")
    ).alias(col_name)
