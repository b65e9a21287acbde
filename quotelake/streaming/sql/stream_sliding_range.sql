SELECT asset, slot_start - steps_back * INTERVAL 15 MINUTE AS window_start,
       min(price) AS low_price, max(price) AS high_price,
       (high_price - low_price) / low_price * 100 AS range_pct
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM {{usable_ticks}})
GROUP BY asset, window_start
HAVING range_pct > 5
