WITH members AS (
    SELECT date_jour, pct_change, vol,
           unnest(['(all)', CASE WHEN display_name IS NULL THEN 'untracked'
                                 ELSE coalesce(category, 'unknown') END]) AS category
    FROM {{daily_closes}} LEFT JOIN tracked_assets USING (asset)
)
SELECT date_jour, category, count(*) AS n_assets,
       count(*) FILTER (pct_change > 0) AS n_up,
       count(*) FILTER (pct_change < 0) AS n_down,
       median(pct_change) AS median_change_pct,
       sum(vol) FILTER (vol >= 0) AS total_vol
FROM members
GROUP BY date_jour, category
