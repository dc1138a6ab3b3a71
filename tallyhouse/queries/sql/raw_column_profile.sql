WITH cells AS (
    SELECT 'bank_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bank_transactions)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_details', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_details)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'email_campaigns', * FROM (SELECT COLUMNS(*)::VARCHAR FROM email_campaigns)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'facebook_data', * FROM (SELECT COLUMNS(*)::VARCHAR FROM facebook_data)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'instagram_data', * FROM (SELECT COLUMNS(*)::VARCHAR FROM instagram_data)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cell) AS row_count, count(cell) - count(v) AS null_count,
       sum(regexp_full_match(text, ' *')::INT)::BIGINT AS blank_count,
       sum((text LIKE ' %' OR text LIKE '% ')::INT)::BIGINT AS padded_count,
       max(length(text))::INT AS max_length
FROM (SELECT *, cells.column_name AS cell, if(data_type = 'VARCHAR', v, NULL) AS text
      FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name))
WHERE table_name IN ('bank_transactions', 'order_details', 'email_campaigns',
                     'facebook_data', 'instagram_data')
GROUP BY ALL
