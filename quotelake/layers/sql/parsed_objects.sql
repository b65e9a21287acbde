-- Every bronze object with the members of its envelope, as far as it has one.
WITH documents AS (
    SELECT object_key, raw_text,
           stored_at AT TIME ZONE 'UTC' AS stored_at,
           object_key LIKE '%.json' AND regexp_matches(raw_text, '\S') AS is_envelope,
           CASE WHEN json_valid(raw_text) AND regexp_matches(raw_text, '^\s*\{')
                THEN raw_text END AS document
    FROM bronze_objects
), members AS (
    SELECT *,
           document ->> 'source' AS source,
           document ->> 'ingestion_timestamp' AS ingestion_timestamp,
           document -> 'raw_payload' AS raw_payload
    FROM documents
)
SELECT *, {{ingestion_time}} AS exact_time, {{numeric_payload}} AS payload
FROM members
