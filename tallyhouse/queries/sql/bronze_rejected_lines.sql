SELECT feed_name, file_name, line_no, reason, bad_column, line_text
FROM {_judged_lines}
WHERE reason IS NOT NULL
