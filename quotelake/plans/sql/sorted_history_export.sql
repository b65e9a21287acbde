SELECT row_number() OVER (ORDER BY exact_time NULLS LAST,
                                   bitcoin_price NULLS FIRST, bitcoin_vol NULLS FIRST,
                                   ethereum_price NULLS FIRST, ethereum_vol NULLS FIRST,
                                   solana_price NULLS FIRST, solana_vol NULLS FIRST) AS row_no,
       exact_time,
       bitcoin_price, bitcoin_vol, ethereum_price, ethereum_vol, solana_price, solana_vol
FROM {{timed_silver}}
