-- Longer terms come first in the pattern, so the longest one at a position wins.
WITH pattern AS (
    SELECT '(?i)' || string_agg(regexp_escape(term_text), '|' ORDER BY length(term_text) DESC) AS p
    FROM sensitive_terms
    WHERE trim(term_text, ' ') <> ''
)
SELECT bank_date, bank_amount,
       coalesce(array_to_string(pieces, '[MASKED]'), bank_memo) AS masked_memo,
       coalesce(len(pieces) - 1, 0)::INT AS replacements
FROM (SELECT *, regexp_split_to_array(bank_memo, (FROM pattern)) AS pieces FROM bank_transactions)
