SELECT bank_date AS transaction_date, bank_transaction, bank_transaction_name AS transaction_name,
       bank_amount AS transaction_amount, 'Revenue' AS transaction_type, revenue_type,
       if(revenue_type IN ('Events', 'Retail'), channel, NULL) AS retail_revenue_source
FROM {_labelled_bank_lines}
WHERE bank_amount IS NOT NULL AND NOT is_injection
