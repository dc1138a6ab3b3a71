SELECT d AS date_key, year(d)::INT AS year, month(d)::INT AS month_num, monthname(d) AS month_name,
       day(d)::INT AS day, dayname(d) AS day_of_week_name, isodow(d)::INT AS day_of_week_num,
       quarter(d)::INT AS quarter,
       (1 + count(*) FILTER (isodow(d) = 7 AND dayofyear(d) > 1)
            OVER (PARTITION BY year(d) ORDER BY d))::INT AS week_num,
       CASE WHEN month(d) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(d) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(d) BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Winter' END AS season,
       if(isodow(d) > 5, 'Yes', 'No') AS is_weekend,
       year(d) >= 2021 AND strftime(d, '%m-%d') IN ('01-01', '07-04', '12-25') AS is_holiday,
       (SELECT first(special_event_name ORDER BY event_start_date, special_event_name)
        FROM {_event_claims} AS claim WHERE claim.date_key = d) AS special_event
FROM (SELECT range::DATE AS d FROM range(DATE '2018-01-01', DATE '2027-01-01', INTERVAL 1 DAY))
