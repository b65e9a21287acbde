SELECT source, slot_start::DATE AS date_jour, count(*) AS n_votes,
       count(*) FILTER (abs(deviation) > 1) AS n_outvoted,
       avg(deviation) FILTER (abs(deviation) <= 1) AS bias_pct,
       max(abs(deviation)) AS max_deviation_pct
FROM (
    SELECT *, (vote - median_price) / median_price * 100 AS deviation
    FROM {{provider_votes}} JOIN {{consensus_price}} USING (asset, slot_start)
    WHERE n_sources >= 3
)
GROUP BY source, date_jour
