WITH marked AS (
    SELECT *, exact_time > lag(exact_time) OVER (PARTITION BY asset, source ORDER BY exact_time)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM {{utc_ticks}} WHERE exact_time IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY asset, source ORDER BY exact_time) AS n_pauses
    FROM marked
)
SELECT asset, source, min(exact_time) AS session_start, max(exact_time) AS session_end,
       count(*) AS n_ticks
FROM numbered
GROUP BY asset, source, n_pauses
