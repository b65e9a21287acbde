SELECT exact_time::DATE AS date_jour, asset, count(*) AS n_points,
       min(price) AS min_price, max(price) AS max_price,
       first(price ORDER BY exact_time, price NULLS FIRST) AS first_price,
       last(price ORDER BY exact_time, price NULLS FIRST) AS last_price,
       last(vol ORDER BY exact_time, price NULLS FIRST, vol NULLS FIRST) AS last_vol,
       if(first_price = 0, 0, (last_price - first_price) / first_price * 100) AS pct_change
FROM {{gold_to_quotes}}
WHERE exact_time IS NOT NULL
GROUP BY date_jour, asset
