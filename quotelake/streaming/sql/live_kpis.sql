SELECT asset,
       first(price ORDER BY exact_time, tick_id) FILTER (exact_time IS NOT NULL) AS first_price,
       max(exact_time) AS latest_time,
       last(price ORDER BY exact_time, tick_id) FILTER (exact_time IS NOT NULL) AS latest_price,
       last(vol ORDER BY exact_time, tick_id) FILTER (exact_time IS NOT NULL) AS latest_vol,
       if(first_price = 0, 0, (latest_price - first_price) / first_price * 100) AS pct_change,
       count(*) AS n_points
FROM {{utc_ticks}}
GROUP BY asset
