SELECT date_trunc('month', bank_date)::DATE AS month_start,
       count(*) FILTER (is_injection) AS injection_lines,
       sum(if(is_injection, bank_amount, 0))::DECIMAL(22, 2) AS injection_amount,
       count(*) FILTER (NOT is_injection) AS revenue_lines,
       sum(if(is_injection, 0, bank_amount))::DECIMAL(22, 2) AS revenue_amount
FROM {_labelled_bank_lines}
WHERE bank_amount IS NOT NULL
GROUP BY ALL
