WITH gold AS {{timed_silver}}
SELECT exact_time, 'bitcoin' AS asset, bitcoin_price AS price, bitcoin_vol AS vol FROM gold
UNION ALL
SELECT exact_time, 'ethereum', ethereum_price, ethereum_vol FROM gold
UNION ALL
SELECT exact_time, 'solana', solana_price, solana_vol FROM gold
