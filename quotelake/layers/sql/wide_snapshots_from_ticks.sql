SELECT slot_start,
       slot_start::DATE AS date_jour,
       max(price) FILTER (asset = 'bitcoin') AS bitcoin_price,
       max(vol) FILTER (asset = 'bitcoin') AS bitcoin_vol,
       max(price) FILTER (asset = 'ethereum') AS ethereum_price,
       max(vol) FILTER (asset = 'ethereum') AS ethereum_vol,
       max(price) FILTER (asset = 'solana') AS solana_price,
       max(vol) FILTER (asset = 'solana') AS solana_vol,
       bitcoin_vol + ethereum_vol + solana_vol AS total_market_volume_top3
FROM {{quarter_hour_snapshots}}
WHERE asset IN ('bitcoin', 'ethereum', 'solana')
GROUP BY slot_start
