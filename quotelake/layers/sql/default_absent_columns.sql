SELECT {{ingestion_time}} AS exact_time,
       bitcoin_price::DOUBLE AS bitcoin_price, bitcoin_vol, ethereum_price, ethereum_vol,
       0::DOUBLE AS solana_price, 0::DOUBLE AS solana_vol
FROM legacy_snapshots
