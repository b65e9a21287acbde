SELECT asset, exact_time, price, format('${:,.2f}', price) AS price_label,
       min(price) OVER chart * 0.998 AS band_lo,
       max(price) OVER chart * 1.002 AS band_hi
FROM {{gold_to_quotes}}
WHERE asset IN ('bitcoin', 'ethereum')
WINDOW chart AS (PARTITION BY asset)
QUALIFY count(*) OVER chart >= 2
