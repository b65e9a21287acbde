WITH bases AS (
    SELECT asset, latest_time,
           last(price ORDER BY exact_time, tick_id) AS latest_price,
           last(price ORDER BY exact_time, tick_id)
               FILTER (exact_time <= latest_time - INTERVAL 1 HOUR) AS base_1h,
           last(price ORDER BY exact_time, tick_id)
               FILTER (exact_time <= latest_time - INTERVAL 24 HOUR) AS base_24h,
           last(price ORDER BY exact_time, tick_id)
               FILTER (exact_time <= latest_time - INTERVAL 168 HOUR) AS base_7d
    FROM (SELECT *, max(exact_time) OVER (PARTITION BY asset) AS latest_time FROM {{usable_ticks}})
    GROUP BY asset, latest_time
)
SELECT asset, latest_time, latest_price,
       (latest_price - base_1h) / base_1h * 100 AS pct_change_1h,
       (latest_price - base_24h) / base_24h * 100 AS pct_change_24h,
       (latest_price - base_7d) / base_7d * 100 AS pct_change_7d
FROM bases
