-- ¤ holds the place of the word CUSTOMER, which is no name. DuckDB measures distances in bytes,
-- so accented letters are first replaced by one that no phrase has.
WITH wordings AS (
    SELECT upper(trim(transaction_name, ' '))
               .regexp_replace('((?:PMT|PAYMENT|TRANSFER) +(?:FROM|TO) +)CUSTOMER\b', '\1¤', 'g')
               .regexp_replace(
                   '\b((?:(?:PMT|PAYMENT|TRANSFER) +(?:FROM|TO)(?: +¤)?|(?:INCOMING|OUTGOING) +WIRE'
                   || '|CARD +PURCHASE) +)\pL[\pL\pM''’.-]*(?:,? +\pL[\pL\pM''’.-]*)*',
                   '\1<NAME>', 'g')
               .replace('¤', 'CUSTOMER')
               .regexp_replace('\d+', '#', 'g') AS wording,
           count(*) AS transactions, sum(transaction_amount)::DECIMAL(22, 2) AS amount,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM {silver_revenue}
    WHERE revenue_type IS NULL AND upper(rtrim(bank_transaction, ' ')) = 'CREDIT'
    GROUP BY ALL
)
SELECT DISTINCT ON (wording) wordings.*, phrase AS nearest_phrase,
       levenshtein(regexp_replace(wording, '[^ -~]', '?', 'g'), phrase)::INT AS edit_distance
FROM wordings LEFT JOIN {_bank_phrases} ON wording IS NOT NULL
ORDER BY edit_distance, phrase
