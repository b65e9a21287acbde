WITH cards AS (
    SELECT asset,
           first(price ORDER BY exact_time, price NULLS FIRST)
               FILTER (exact_time IS NOT NULL) AS first_price,
           last(price ORDER BY exact_time, price NULLS FIRST)
               FILTER (exact_time IS NOT NULL) AS latest_price,
           last(vol ORDER BY exact_time, price NULLS FIRST, vol NULLS FIRST)
               FILTER (exact_time IS NOT NULL) AS volume,
           count(*) AS n_points
    FROM {{gold_to_quotes}}
    GROUP BY asset
)
SELECT asset, first_price, latest_price, volume AS latest_vol,
       if(first_price = 0, 0, (latest_price - first_price) / first_price * 100) AS pct_change,
       n_points,
       format('${:,.2f}', latest_price) AS price_label,
       {{abbreviated_volume}} AS vol_label,
       format('{} {:.2f}%', if(pct_change < 0, '▼', '▲'), abs(pct_change)) AS change_label,
       CASE WHEN pct_change < 0 THEN 'down' WHEN pct_change >= 0 THEN 'up' END AS direction
FROM cards
