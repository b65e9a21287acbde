-- Of the pages with one payload, that with the least id is the response, and the others revisit it.
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS digest_bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(digest_bits, place, 5))::INT + 1]
            FOR place IN range(1, 160, 5)
        ],
        ''
    ) AS payload_digest,
    if(page_id IS NOT DISTINCT FROM response_id, 'response', 'revisit') AS record_type,
    if(record_type = 'revisit', response_id, NULL) AS refers_to
FROM payloads
