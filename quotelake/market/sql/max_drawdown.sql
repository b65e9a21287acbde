WITH ticks AS (
    SELECT asset, exact_time, price, row_number() OVER series AS place,
           max(price) OVER series AS peak, (peak - price) / peak * 100 AS drawdown
    FROM {{usable_ticks}}
    WINDOW series AS (PARTITION BY asset ORDER BY exact_time, tick_id)
), troughs AS (
    SELECT * FROM ticks
    WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY asset ORDER BY drawdown DESC, place) = 1
)
SELECT asset, coalesce(troughs.drawdown, 0) AS drawdown_pct,
       min(ticks.exact_time) FILTER (ticks.price = troughs.peak) AS peak_time,
       troughs.peak AS peak_price, troughs.exact_time AS trough_time, troughs.price AS trough_price,
       min(ticks.exact_time) FILTER (ticks.place > troughs.place AND ticks.price >= troughs.peak)
           AS recovered_time
FROM ticks LEFT JOIN troughs USING (asset)
GROUP BY ALL
