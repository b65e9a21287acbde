SELECT asset, time_bucket(INTERVAL 15 MINUTE, exact_time) AS slot_start, exact_time, price, vol,
       count(*) OVER (PARTITION BY asset, slot_start) AS n_ticks
FROM (SELECT DISTINCT * FROM {{utc_ticks}})
WHERE received_at BETWEEN exact_time - INTERVAL 1 HOUR AND exact_time + INTERVAL 1 HOUR
QUALIFY row_number()
    OVER (PARTITION BY asset, slot_start ORDER BY exact_time DESC, tick_id DESC) = 1
