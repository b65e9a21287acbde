SELECT date_jour, asset, vol,
       sum(vol) OVER (PARTITION BY date_jour) AS total_vol,
       vol / nullif(total_vol, 0) * 100 AS share_pct,
       (rank() OVER (PARTITION BY date_jour ORDER BY vol DESC))::INTEGER AS vol_rank
FROM {{daily_volumes}}
