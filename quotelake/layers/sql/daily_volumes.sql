-- Each asset's last valid volume of each day.
SELECT asset, exact_time::DATE AS date_jour, last(vol ORDER BY exact_time, tick_id) AS vol
FROM {{utc_ticks}}
WHERE exact_time IS NOT NULL AND vol >= 0
GROUP BY ALL
