SELECT f[1]::DATE AS bank_date, f[2] AS bank_transaction, f[3] AS bank_transaction_name,
       f[4] AS bank_memo, f[5]::DECIMAL(12, 2) AS bank_amount
FROM {_loaded_lines}
WHERE feed_name = 'bank_transactions'
