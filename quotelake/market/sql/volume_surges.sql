SELECT asset, date_jour, vol, median(vol) OVER week_before AS usual_vol,
       vol / nullif(usual_vol, 0) AS ratio
FROM {{daily_volumes}}
WINDOW week_before AS (PARTITION BY asset ORDER BY date_jour
                       RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY count(*) OVER week_before >= 4 AND usual_vol > 0 AND vol >= 3 * usual_vol
