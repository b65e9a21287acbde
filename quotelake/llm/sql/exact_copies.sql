-- Of the texts that are equal but for white space, the longest stays, then that with the least id.
WITH texts AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER by_preference AS keep_id,
    count(*) OVER (PARTITION BY normal) AS group_size,
    row_number() OVER by_preference = 1 AS kept,
    sha256(normal) AS text_sha256
FROM texts
WINDOW by_preference AS (PARTITION BY normal ORDER BY n_chars DESC, doc_id NULLS LAST)
