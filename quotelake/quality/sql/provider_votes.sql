-- Each provider's last usable price per asset and quarter hour.
SELECT asset, slot_start, source, last(price ORDER BY exact_time, tick_id) AS vote
FROM {{usable_ticks}}
GROUP BY ALL
