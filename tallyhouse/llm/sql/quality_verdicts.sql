WITH parsed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM parsed
),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS run
    FROM placed
    WINDOW reading AS (PARTITION BY row_no ORDER BY place)
),
covered AS (
    SELECT row_no, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1)
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{L}')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM parsed
    LEFT JOIN (SELECT row_no, count(DISTINCT place) AS repeated FROM covered GROUP BY ALL) USING (row_no)
),
judged AS (
    SELECT *,
           (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::INT
           + 4 * (100 * n_symbols > 10 * n_words)::INT
           + 8 * (100 * n_dup_lines > 50 * n_lines)::INT
           + 16 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
           + 32 * (100 * n_letters < 60 * word_chars)::INT
           + 64 * (100 * n_capitals > 50 * n_letters)::INT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures & 3 <> 0 AS base_failed, failures = 0 AS kept, 2 AS policy_version, failures
FROM judged
