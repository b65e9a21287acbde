SELECT exact_time::DATE AS date_jour,
       count(*) FILTER (stored_at::DATE <= exact_time::DATE) AS n_before,
       count(*) AS n_after,
       n_after > n_before AS rewritten,
       max(bitcoin_price) AS max_bitcoin_price
FROM {{parsed_objects}}, LATERAL {{payload_measures}} measures
WHERE is_envelope AND exact_time IS NOT NULL
GROUP BY date_jour
