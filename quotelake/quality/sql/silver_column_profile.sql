SELECT coalesce(source, 'unknown') AS source, measure, count(*) AS n_rows,
       count(*) - count(amount) AS n_null,
       count(*) FILTER (amount = 0) AS n_zero,
       count(*) FILTER (amount < 0) AS n_negative,
       count(DISTINCT amount) AS n_distinct,
       min(amount) AS min_value, max(amount) AS max_value,
       avg(amount) AS mean_value, stddev_samp(amount) AS stddev_value
FROM silver_snapshots
UNPIVOT INCLUDE NULLS (amount FOR measure IN (bitcoin_price, bitcoin_vol, ethereum_price,
                                              ethereum_vol, solana_price, solana_vol))
GROUP BY ALL
