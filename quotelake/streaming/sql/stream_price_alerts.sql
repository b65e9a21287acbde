WITH alerts AS (SELECT *, unnest(['above', 'below']) AS side FROM watchlist_entries)
SELECT entry_id, side, tick_id, received_at AS fired_at, price
FROM alerts JOIN {{usable_ticks}} USING (asset)
WHERE exact_time >= added_at AT TIME ZONE 'UTC'
  AND if(side = 'above', price >= alert_above, price <= alert_below)
QUALIFY row_number() OVER (PARTITION BY entry_id, side ORDER BY received_at, tick_id) = 1
