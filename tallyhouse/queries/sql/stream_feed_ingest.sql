SELECT feed_name, coalesce(reason, 'loaded') AS outcome, count(*) AS line_count
FROM {_judged_lines}
GROUP BY ALL
