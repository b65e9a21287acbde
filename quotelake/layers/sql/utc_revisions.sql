-- Every revision, once.
SELECT DISTINCT * REPLACE (exact_time AT TIME ZONE 'UTC' AS exact_time,
                           revised_at AT TIME ZONE 'UTC' AS revised_at)
FROM quote_revisions
