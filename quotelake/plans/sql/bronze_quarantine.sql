SELECT object_key,
       CASE WHEN object_key NOT LIKE '%.json' THEN 'wrong_suffix'
            WHEN NOT is_envelope THEN 'blank'
            WHEN document IS NULL THEN 'malformed'
            WHEN exact_time IS NULL THEN 'bad_time'
            WHEN payload IS NULL THEN 'bad_payload'
            WHEN bitcoin_price + ethereum_price + solana_price IS NULL THEN 'missing_price'
            WHEN least(bitcoin_price, ethereum_price, solana_price) <= 0
              OR least(bitcoin_vol, ethereum_vol, solana_vol) < 0 THEN 'bad_value'
            WHEN row_number() OVER (PARTITION BY is_envelope, raw_text
                                    ORDER BY stored_at, object_key) > 1 THEN 'duplicate'
       END AS reason,
       raw_text
FROM {{parsed_objects}}, LATERAL {{payload_measures}} measures
QUALIFY reason IS NOT NULL
