SELECT exact_time, exact_time::DATE AS date_jour, measures.*,
       bitcoin_vol + ethereum_vol + solana_vol AS total_market_volume_top3
FROM {{parsed_objects}}, LATERAL {{payload_measures}} measures
WHERE is_envelope
