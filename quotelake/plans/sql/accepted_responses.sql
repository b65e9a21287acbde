-- The responses that become envelopes.
SELECT DISTINCT poll_id, source, fetched_at AT TIME ZONE 'UTC' AS exact_time,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS raw_payload
FROM poll_responses
WHERE status_code = 200 AND raw_payload IS NOT NULL
