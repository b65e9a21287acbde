WITH RECURSIVE closes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date_jour) AS step
    FROM {{daily_closes}}
), averages(asset, date_jour, step, ema_12, ema_26, macd_signal) AS (
    SELECT asset, date_jour, step, close_price, close_price, 0::DOUBLE FROM closes WHERE step = 1
    UNION ALL
    SELECT closes.asset, closes.date_jour, closes.step,
           ema_12 + (close_price - ema_12) * 2 / 13 AS fast,
           ema_26 + (close_price - ema_26) * 2 / 27 AS slow,
           macd_signal + (fast - slow - macd_signal) * 2 / 10
    FROM averages JOIN closes ON closes.asset = averages.asset AND closes.step = averages.step + 1
)
SELECT asset, date_jour, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal
FROM averages
