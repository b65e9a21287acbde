WITH asked AS (
    SELECT collector_id,
           time_bucket(INTERVAL 15 MINUTE, scheduled_at AT TIME ZONE 'UTC') AS slot,
           bool_or(status_code IS NOT DISTINCT FROM 200) AS good
    FROM poll_responses
    GROUP BY ALL
), expected AS (
    SELECT collector_id, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot
    FROM asked
    GROUP BY collector_id
), numbered AS (
    SELECT *, count(*) FILTER (good) OVER (PARTITION BY collector_id ORDER BY slot) AS outage
    FROM expected LEFT JOIN asked USING (collector_id, slot)
)
SELECT collector_id, min(slot) AS outage_start, max(slot) + INTERVAL 15 MINUTE AS outage_end,
       count(good) AS n_failed, count(*) - count(good) AS n_skipped
FROM numbered
WHERE good IS NOT TRUE
GROUP BY collector_id, outage
