SELECT exact_time, exact_time::DATE AS date_jour,
       bitcoin_price, bitcoin_vol, ethereum_price, ethereum_vol, solana_price, solana_vol,
       bitcoin_vol + ethereum_vol + solana_vol AS total_market_volume_top3
FROM {{timed_silver}}
