SELECT channel, grain, date_trunc(grain, metric_date)::DATE AS period_start,
       count(DISTINCT metric_date) AS days_reported, sum(d.follows)::BIGINT AS follows,
       sum(d.interactions)::BIGINT AS interactions, sum(d.link_clicks)::BIGINT AS link_clicks,
       sum(d.reach)::BIGINT AS reach, sum(d.visits)::BIGINT AS visits,
       sum(d.link_clicks) / nullif(sum(d.reach), 0) AS ctr
FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM {silver_social_days}) AS d
WHERE metric_date IS NOT NULL
GROUP BY ALL
