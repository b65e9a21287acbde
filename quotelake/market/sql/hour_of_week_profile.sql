WITH closes AS (
    SELECT asset, date_trunc('hour', exact_time) AS hour_start,
           last(price ORDER BY exact_time, tick_id) AS price
    FROM {{usable_ticks}}
    GROUP BY ALL
), moves AS (
    SELECT later.asset, later.hour_start, (later.price - earlier.price) / earlier.price * 100 AS pct
    FROM closes later JOIN closes earlier
        ON earlier.asset = later.asset AND earlier.hour_start = later.hour_start - INTERVAL 1 HOUR
)
SELECT coalesce(category, 'unknown') AS category,
       isodow(hour_start)::INTEGER AS iso_weekday, hour(hour_start)::INTEGER AS utc_hour,
       count(*) AS n_moves, avg(abs(pct)) AS mean_abs_move_pct, avg((pct > 0)::INTEGER) AS up_share
FROM moves JOIN tracked_assets USING (asset)
GROUP BY ALL
