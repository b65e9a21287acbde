WITH arrivals AS (
    SELECT source, received_at::DATE AS received_date,
           (epoch_us(received_at) - epoch_us(exact_time)) / 1e6 AS delay,
           max(exact_time) OVER (PARTITION BY asset, source ORDER BY epoch_us(received_at)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               > exact_time AS overtaken
    FROM (SELECT DISTINCT * FROM {{utc_ticks}} WHERE exact_time IS NOT NULL)
)
SELECT source, received_date, count(*) AS n_ticks,
       count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay > 900) AS n_late,
       list(delay ORDER BY delay)[(50 * n_ticks + 99) // 100] AS p50_lag,
       list(delay ORDER BY delay)[(99 * n_ticks + 99) // 100] AS p99_lag,
       max(delay) AS max_lag,
       count(*) FILTER (overtaken) AS n_out_of_order
FROM arrivals
GROUP BY source, received_date
