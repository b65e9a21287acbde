WITH daily AS (SELECT * FROM {{daily_returns}} SEMI JOIN tracked_assets USING (asset))
SELECT a.asset AS asset_a, b.asset AS asset_b, count(*)::INTEGER AS n_days,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM daily a JOIN daily b ON a.date_jour = b.date_jour AND a.asset < b.asset
GROUP BY asset_a, asset_b
HAVING n_days >= 20
