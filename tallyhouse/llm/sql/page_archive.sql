WITH hashed AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex
    FROM pages
),
grouped AS (
    SELECT *, max(page_id) OVER (PARTITION BY hex) AS response, unhex(hex)::BIT::VARCHAR AS bits
    FROM hashed
)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[bits[n + 1:n + 5]::BIT::INT + 1] FOR n IN range(0, 160, 5)],
           ''
       ) AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to,
       url
FROM grouped
