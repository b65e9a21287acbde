-- Every tick with a time and a positive price, once.
SELECT DISTINCT *,
       exact_time::DATE AS date_jour,
       time_bucket(INTERVAL 15 MINUTE, exact_time) AS slot_start
FROM {{utc_ticks}}
WHERE exact_time IS NOT NULL AND price > 0
