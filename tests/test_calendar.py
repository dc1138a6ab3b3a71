from datetime import date

from tallyhouse.functions.dates import DateRange
from tallyhouse.operators.calendar import (
    contested_event_days,
    dim_date,
    parse_event_calendar,
)
from tallyhouse.operators.marketing import email_campaigns
from tests.support import make_table_from_tuples, shown


def events(spark, *rows):
    columns = "event_start_date event_end_date special_event_name"
    return parse_event_calendar(
        make_table_from_tuples(spark, "special_events_calendar", columns, *rows)
    )


def test_parses_only_valid_month_day_year_dates(spark):
    invalid_dates = [
        "2/30/2023",
        "1/2/23",
        " 1/2/2023",
        "1/2/2023\n",
        "2023-01-02",
        "13/1/2023",
        None,
    ]
    raw_rows = [
        (text, None, None) for text in ["1/2/2023", "02/29/2024", *invalid_dates]
    ]
    expected = [(None,)] * len(invalid_dates) + [("2023-01-02",), ("2024-02-29",)]
    assert shown(events(spark, *raw_rows), "event_start_date") == expected


def test_weeks_start_on_sunday_and_weekdays_are_numbered_from_monday(spark):
    columns = "date_key week_num day_of_week_num day_of_week_name season is_weekend is_holiday"
    days = {row[0]: row[1:] for row in shown(dim_date(events(spark)), columns)}
    assert len(days) == 3287
    assert sum(day[-1] for day in days.values()) == 18
    assert days["2020-12-25"] == (52, 5, "Friday", "Winter", "No", False)
    assert days["2021-01-01"] == (1, 5, "Friday", "Winter", "No", True)
    assert days["2021-01-03"] == (2, 7, "Sunday", "Winter", "Yes", False)
    assert days["2023-01-01"] == (1, 7, "Sunday", "Winter", "Yes", True)
    assert days["2024-11-30"] == (48, 6, "Saturday", "Fall", "Yes", False)
    assert days["2024-12-30"] == (53, 1, "Monday", "Winter", "No", False)


def test_overlapping_events_resolve_to_earliest_start_and_are_reported(spark):
    events_df = events(
        spark,
        ("1/1/0001", "1/2/2024", "Zither Week"),
        ("1/2/2024", "1/3/2024", "Bake-off"),
        ("1/2/2024", "1/3/2024", "Auction"),
        ("1/5/2024", "1/4/2024", "Backwards"),
        ("1/4/2024", None, "Endless"),
        ("1/1/2024", "1/5/2024", None),
    )
    date_range = DateRange(date(2024, 1, 1), date(2024, 1, 5))
    daily_events = shown(
        dim_date(events_df, date_range, holidays=[]), "day special_event"
    )
    assert [name for _, name in daily_events] == [
        "Zither Week",
        "Zither Week",
        "Auction",
        None,
        None,
    ]
    assert shown(contested_event_days(events_df, date_range)) == [
        ("2024-01-02", 3, "Zither Week"),
        ("2024-01-03", 2, "Auction"),
    ]


def test_send_times_round_to_nearest_second_without_time_zone_conversion(spark):
    timestamps = [
        "2024-03-10 02:30:00.499999",
        "2024-05-01 09:30:15.5",
        "2024-05-02 23:59:59.5",
        None,
    ]
    campaigns = make_table_from_tuples(
        spark, "email_campaigns", "send_date", *zip(timestamps)
    )
    assert shown(email_campaigns(campaigns), "send_date send_time") == [
        (None, None),
        ("2024-03-10", "02:30:00"),
        ("2024-05-01", "09:30:16"),
        ("2024-05-02", "00:00:00"),
    ]
