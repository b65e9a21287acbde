SELECT tick_id, asset, exact_time,
       count(*) OVER last_day AS n_ticks,
       min(price) OVER last_day AS low_24h,
       max(price) OVER last_day AS high_24h,
       avg(price) OVER last_day AS mean_24h
FROM {{usable_ticks}}
WINDOW last_day AS (PARTITION BY asset ORDER BY exact_time
                    RANGE (INTERVAL 24 HOUR - INTERVAL 1 MICROSECOND) PRECEDING)
