-- Every row of the tick feed.
SELECT * REPLACE (exact_time AT TIME ZONE 'UTC' AS exact_time,
                  received_at AT TIME ZONE 'UTC' AS received_at)
FROM quote_ticks
