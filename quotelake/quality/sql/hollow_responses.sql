WITH answers AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                THEN body END AS raw_payload
    FROM poll_responses
    WHERE status_code = 200
), judged AS (
    SELECT poll_id, source, (scheduled_at AT TIME ZONE 'UTC')::DATE AS date_jour,
           CASE WHEN body IS NULL OR NOT regexp_matches(body, '\S') THEN 'blank'
                WHEN raw_payload IS NULL THEN 'malformed'
                WHEN payload IS NULL THEN 'bad_payload'
                WHEN bitcoin_price + ethereum_price + solana_price IS NULL THEN 'missing_price'
                WHEN least(bitcoin_price, ethereum_price, solana_price) <= 0
                  OR least(bitcoin_vol, ethereum_vol, solana_vol) < 0 THEN 'bad_value'
           END AS reason
    FROM (SELECT *, {{numeric_payload}} AS payload FROM answers), LATERAL {{payload_measures}}
)
SELECT source, date_jour, reason, count(*) AS n_responses, min(poll_id) AS example_poll_id
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
