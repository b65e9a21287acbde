SELECT asset, slot_start, count(*)::INTEGER AS n_sources, median(vote) AS median_price,
       (max(vote) - min(vote)) / median_price * 100 AS spread_pct
FROM {{provider_votes}}
GROUP BY asset, slot_start
