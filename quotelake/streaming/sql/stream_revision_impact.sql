SELECT DISTINCT revision_id, tick_id, ticks.asset, is_delete,
       ticks.price AS old_price,
       if(is_delete, NULL, revisions.price) AS new_price,
       (epoch_us(revised_at) - epoch_us(received_at)) / 1e6 AS delay_seconds,
       CASE WHEN old_price > 0 THEN (new_price - old_price) / old_price * 100 END AS change_pct
FROM {{utc_revisions}} revisions JOIN {{utc_ticks}} ticks USING (tick_id)
WHERE abs(delay_seconds) <= 86400
