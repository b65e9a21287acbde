-- The six wide measures of the enclosing row's payload.
SELECT (payload ->> '$.bitcoin.usd')::DOUBLE AS bitcoin_price,
       (payload ->> '$.bitcoin.usd_24h_vol')::DOUBLE AS bitcoin_vol,
       (payload ->> '$.ethereum.usd')::DOUBLE AS ethereum_price,
       (payload ->> '$.ethereum.usd_24h_vol')::DOUBLE AS ethereum_vol,
       (payload ->> '$.solana.usd')::DOUBLE AS solana_price,
       (payload ->> '$.solana.usd_24h_vol')::DOUBLE AS solana_vol
