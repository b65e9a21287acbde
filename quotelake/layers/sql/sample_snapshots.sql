SELECT asset, time_bucket(INTERVAL 15 MINUTE, exact_time) AS slot_start, exact_time, price, vol
FROM {{utc_ticks}}
WHERE exact_time IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY asset, slot_start ORDER BY exact_time DESC, tick_id DESC) = 1
