WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY asset, source ORDER BY exact_time, tick_id)
         - row_number() OVER (PARTITION BY asset, source, price ORDER BY exact_time, tick_id) AS run
    FROM {{usable_ticks}}
)
SELECT first(tick_id ORDER BY exact_time, tick_id) AS first_tick_id, asset, source,
       min(exact_time) AS run_start, max(exact_time) AS run_end, price, count(*) AS n_ticks
FROM numbered
GROUP BY asset, source, price, run
HAVING n_ticks >= 5
