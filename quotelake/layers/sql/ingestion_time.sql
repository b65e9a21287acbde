-- The instant that the enclosing row's ingestion_timestamp names, or null.
SELECT try_cast(CASE WHEN regexp_matches(text, '[T ].*(Z|[+-][0-9:]+)$') THEN text
                     WHEN length(text) = 10 THEN text || 'T00:00:00Z'
                     ELSE text || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
FROM (SELECT trim(ingestion_timestamp) AS text)
