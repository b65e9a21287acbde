SELECT asset, source, exact_time, tick_id, received_at, price, vol
FROM {{utc_ticks}}
WHERE exact_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset, source, exact_time ORDER BY received_at, tick_id) = 1
