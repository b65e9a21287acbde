WITH landings AS (
    SELECT stored_at,
           lead(stored_at) OVER (ORDER BY stored_at) AS next_stored_at,
           max(least(exact_time, stored_at)) OVER (ORDER BY stored_at) AS newest
    FROM {{parsed_objects}}
    WHERE is_envelope AND exact_time IS NOT NULL
), by_day AS (
    SELECT *,
           unnest(generate_series(stored_at::DATE, next_stored_at::DATE, INTERVAL 1 DAY)) AS midnight
    FROM landings
), parts AS (
    SELECT midnight::DATE AS date_jour,
           epoch(greatest(stored_at, midnight) - newest) AS first_age,
           epoch(least(next_stored_at, midnight + INTERVAL 1 DAY) - newest) AS last_age
    FROM by_day
)
SELECT date_jour,
       sum(greatest(last_age - greatest(first_age, 1800), 0)) AS stale_seconds,
       max(last_age) AS max_age_seconds
FROM parts
WHERE last_age > first_age
GROUP BY date_jour
