-- The good lines of the files that have at most ten bad ones.
SELECT feed_name, f
FROM {_judged_lines}
QUALIFY reason IS NULL AND count(reason) OVER (PARTITION BY feed_name, file_name) <= 10
