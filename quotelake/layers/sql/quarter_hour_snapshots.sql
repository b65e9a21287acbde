-- Each asset's last usable tick of each quarter hour.
SELECT asset, slot_start, price, vol
FROM {{usable_ticks}}
QUALIFY row_number()
    OVER (PARTITION BY asset, slot_start ORDER BY exact_time DESC, tick_id DESC) = 1
