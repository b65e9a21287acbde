WITH shares AS (
    SELECT *,
           row_number() OVER (PARTITION BY asset ORDER BY exact_time DESC, tick_id DESC) AS row_no,
           price / nullif(max(price) OVER (PARTITION BY asset), 0) * 100 AS pct
    FROM (SELECT DISTINCT * FROM {{utc_ticks}})
)
SELECT asset, row_no::INTEGER AS row_no, tick_id, exact_time, price, vol,
       if(pct > 100, 100, pct) AS pct_of_max
FROM shares
WHERE row_no <= 10 AND exact_time IS NOT NULL
