WITH averaged AS (
    SELECT asset, date_jour,
           avg(close_price) OVER (series ROWS 4 PRECEDING) AS short_avg,
           avg(close_price) OVER (series ROWS 19 PRECEDING) AS long_avg
    FROM {{daily_closes}}
    WINDOW series AS (PARTITION BY asset ORDER BY date_jour)
    QUALIFY row_number() OVER series >= 20
)
SELECT asset, date_jour, if(short_avg > long_avg, 'up', 'down') AS direction, short_avg, long_avg
FROM averaged
WHERE abs(short_avg / long_avg - 1) > 1e-9
QUALIFY direction <> lag(direction) OVER (PARTITION BY asset ORDER BY date_jour)
