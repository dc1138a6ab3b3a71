-- Every bank line, with whether it is a cash injection, its channel and its revenue type.
SELECT *, coalesce(upper(rtrim(bank_transaction, ' ')) = 'CREDIT', false) AS is_credit,
       is_credit AND 'injection' IN labels AS is_injection,
       [c FOR c IN ['WD', 'Square', 'Zelle'] IF c IN labels][1] AS channel,
       coalesce([t FOR t IN ['Hospitality', 'Events'] IF t IN labels][1],
                if(is_credit AND channel IS NOT NULL, 'Retail', NULL)) AS revenue_type
FROM (
    SELECT *, (SELECT coalesce(list(label), []) FROM {_bank_phrases}
               WHERE if(whole, upper(rtrim(bank_transaction_name, ' ')) = phrase,
                        contains(upper(bank_transaction_name), phrase))) AS labels
    FROM bank_transactions
)
