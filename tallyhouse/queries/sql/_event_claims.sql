-- One row per calendar day and event that covers it.
SELECT range::DATE AS date_key, event_start_date, special_event_name
FROM range(DATE '2018-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
JOIN {silver_event_calendar} ON range BETWEEN event_start_date AND event_end_date
WHERE special_event_name IS NOT NULL
