WITH bronze AS (
    SELECT exact_time, payload FROM {{parsed_objects}} WHERE is_envelope
    UNION ALL
    SELECT exact_time, {{numeric_payload}} FROM {{accepted_responses}}
)
SELECT exact_time, exact_time::DATE AS date_jour, measures.*,
       bitcoin_vol + ethereum_vol + solana_vol AS total_market_volume_top3
FROM bronze, LATERAL {{payload_measures}} measures
