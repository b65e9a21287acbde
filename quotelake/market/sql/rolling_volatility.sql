SELECT asset, date_jour, (count(*) OVER recent)::INTEGER AS n_returns,
       stddev_samp(log_return) OVER recent * sqrt(365) * 100 AS volatility_pct
FROM {{daily_returns}}
WINDOW recent AS (PARTITION BY asset ORDER BY date_jour RANGE INTERVAL 29 DAY PRECEDING)
QUALIFY n_returns >= 10
