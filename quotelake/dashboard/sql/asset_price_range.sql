SELECT asset, count(*) AS n_ticks,
       min(price) AS min_price, first(exact_time ORDER BY price, exact_time) AS min_time,
       max(price) AS max_price, first(exact_time ORDER BY price DESC, exact_time) AS max_time,
       min_price * 0.998 AS band_lo, max_price * 1.002 AS band_hi
FROM {{usable_ticks}}
GROUP BY asset
