WITH stretches AS (
    SELECT *, least(lead(exact_time) OVER (PARTITION BY asset ORDER BY exact_time, tick_id),
                    exact_time + INTERVAL 1 HOUR) AS ends_at,
           (date_jour + 1)::TIMESTAMP AS midnight
    FROM {{usable_ticks}}
), parts AS (
    SELECT asset, date_jour, price,
           date_diff('microsecond', exact_time, least(ends_at, midnight)) AS stood
    FROM stretches
    UNION ALL
    SELECT asset, date_jour + 1, price, date_diff('microsecond', midnight, ends_at) FROM stretches
)
SELECT asset, date_jour, sum(stood) / 1e6 AS covered_seconds,
       sum(price * stood) / sum(stood) AS twap
FROM parts
WHERE stood > 0
GROUP BY asset, date_jour
