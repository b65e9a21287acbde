WITH cleaned AS (
    SELECT coalesce(source, 'unknown') AS source, exact_time,
           CASE WHEN bitcoin_price > 0 THEN bitcoin_price END AS bitcoin_price,
           CASE WHEN bitcoin_vol >= 0 THEN bitcoin_vol END AS bitcoin_vol,
           CASE WHEN ethereum_price > 0 THEN ethereum_price END AS ethereum_price,
           CASE WHEN ethereum_vol >= 0 THEN ethereum_vol END AS ethereum_vol,
           CASE WHEN solana_price > 0 THEN solana_price END AS solana_price,
           CASE WHEN solana_vol >= 0 THEN solana_vol END AS solana_vol
    FROM {{timed_silver}}
    WHERE exact_time IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY source, exact_time) AS n_merged
FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY source, exact_time
    ORDER BY list_count([bitcoin_price, bitcoin_vol, ethereum_price, ethereum_vol,
                         solana_price, solana_vol]) DESC,
             bitcoin_price DESC, bitcoin_vol DESC, ethereum_price DESC, ethereum_vol DESC,
             solana_price DESC, solana_vol DESC
) = 1
