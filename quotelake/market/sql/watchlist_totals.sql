WITH assets AS (
    SELECT asset,
           last(vol ORDER BY exact_time, tick_id) AS last_vol,
           first(price ORDER BY exact_time, tick_id) AS first_price,
           (last(price ORDER BY exact_time, tick_id) - first_price) / first_price * 100 AS pct
    FROM {{usable_ticks}}
    GROUP BY asset
)
SELECT watchlist_id, count(*)::INTEGER AS n_assets, count(pct)::INTEGER AS n_quoted,
       CASE WHEN count(last_vol) = count(*) THEN sum(last_vol) END AS total_vol,
       first(asset ORDER BY pct DESC, asset) FILTER (pct IS NOT NULL) AS best_asset,
       max(pct) AS best_pct_change
FROM (SELECT DISTINCT watchlist_id, asset FROM watchlist_entries) LEFT JOIN assets USING (asset)
GROUP BY watchlist_id
