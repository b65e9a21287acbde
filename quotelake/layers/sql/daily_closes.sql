-- Each asset's last usable tick of each day, beside that of the day before.
WITH closes AS (
    SELECT asset, date_jour, price AS close_price, vol
    FROM {{usable_ticks}}
    QUALIFY row_number()
        OVER (PARTITION BY asset, date_jour ORDER BY exact_time DESC, tick_id DESC) = 1
)
SELECT today.*,
       yesterday.close_price AS previous_close,
       yesterday.vol AS previous_vol,
       (today.close_price - yesterday.close_price) / yesterday.close_price * 100 AS pct_change
FROM closes today
LEFT JOIN closes yesterday
    ON yesterday.asset = today.asset AND yesterday.date_jour = today.date_jour - 1
