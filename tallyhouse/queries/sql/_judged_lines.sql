-- Every data line with its fields, and the reason if it doesn't fit its feed.
WITH layout AS (
    SELECT table_name AS feed_name, ordinal_position AS place, column_name, data_type,
           count(*) OVER (PARTITION BY table_name) AS field_count,
           CASE WHEN column_name = 'cust_state' THEN 5
                WHEN column_name = 'bank_transaction' THEN 15
                WHEN column_name = 'send_weekday' THEN 25
                WHEN column_name IN ('bank_transaction_name', 'bank_memo') THEN 150
                WHEN column_name IN ('email_title', 'email_subject', 'email_audience') THEN 255
                ELSE 50 END AS width
    FROM information_schema.columns
    WHERE table_name IN ('bank_transactions', 'order_details', 'email_campaigns',
                         'facebook_data', 'instagram_data')
),
split_lines AS (
    SELECT *, string_split(regexp_replace(line_text, '\r\z', ''), ',') AS fields
    FROM feed_lines JOIN (SELECT DISTINCT feed_name, field_count FROM layout) USING (feed_name)
    WHERE line_no <> 1
),
field_values AS (
    SELECT feed_name, file_name, line_no, place, column_name, data_type, width, fields[place] AS v
    FROM split_lines JOIN layout USING (feed_name, field_count)
    WHERE len(fields) = field_count
),
faults AS (
    SELECT feed_name, file_name, line_no, arg_min(column_name, place) AS bad_column,
           arg_min(if(data_type = 'VARCHAR', 'too_long', 'bad_value'), place) AS fault
    FROM field_values
    WHERE v <> '' AND NOT CASE data_type
        WHEN 'VARCHAR' THEN length(v) <= width
        WHEN 'INTEGER' THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS INTEGER) IS NOT NULL
        WHEN 'BIGINT' THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS BIGINT) IS NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(v, '-?\d+(\.\d+)?')
            AND coalesce(isfinite(try_cast(v AS DOUBLE)), false)
        WHEN 'DECIMAL(12,2)' THEN regexp_full_match(v, '-?\d+(\.\d+)?')
            AND coalesce(abs(try_cast(v AS DECIMAL(18, 2))) < 1e10, false)
        WHEN 'DATE' THEN regexp_full_match(v, '\d{4}-\d\d-\d\d')
            AND v NOT LIKE '0000%' AND try_cast(v AS DATE) IS NOT NULL
        ELSE regexp_full_match(v, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND v NOT LIKE '0000%' AND try_cast(v AS TIMESTAMP) IS NOT NULL END
    GROUP BY ALL
)
SELECT feed_name, file_name, line_no, line_text, bad_column,
       if(len(fields) = field_count, fault, 'field_count') AS reason,
       [nullif(field, '') FOR field IN fields] AS f
FROM split_lines LEFT JOIN faults USING (feed_name, file_name, line_no)
