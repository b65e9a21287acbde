WITH quoted AS (
    SELECT asset, count(DISTINCT tick_id) AS n, max(received_at) AS last_received_at
    FROM {{utc_ticks}}
    GROUP BY asset
), assets AS (
    SELECT *, display_name IS NOT NULL AS is_tracked,
           translate(trim(asset, ' ' || chr(160)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id
    FROM quoted FULL JOIN tracked_assets USING (asset)
), matched AS (
    SELECT *, min(asset) FILTER (is_tracked) OVER (PARTITION BY plain_id) AS lookalike FROM assets
)
SELECT asset,
       CASE WHEN NOT is_tracked THEN if(lookalike IS NULL, 'untracked', 'misspelt')
            WHEN n IS NULL THEN 'never_quoted'
            WHEN last_received_at < max(last_received_at) OVER () - INTERVAL 7 DAY THEN 'quiet'
            ELSE 'active' END AS status,
       if(is_tracked, NULL, lookalike) AS likely_asset,
       coalesce(n, 0) AS n_ticks,
       last_received_at
FROM matched
