WITH judged AS (
    SELECT asset, source, slot_start::DATE AS date_jour,
           count(*) OVER (PARTITION BY asset, slot_start) AS n_in_slot,
           count(DISTINCT source) OVER (PARTITION BY asset, date_jour) AS n_in_day
    FROM {{provider_votes}}
)
SELECT source, date_jour, count(*) AS n_snapshots,
       count(*) FILTER (n_in_slot = 1) AS n_sole_snapshots,
       count(DISTINCT asset) FILTER (n_in_day = 1) AS n_sole_assets
FROM judged
GROUP BY source, date_jour
