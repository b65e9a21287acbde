WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY watchlist_id)::INT AS n_assets
    FROM (SELECT DISTINCT watchlist_id, asset FROM watchlist_entries)
), closes AS (
    SELECT asset, date_jour, close_price FROM {{daily_closes}}
), calendar AS (
    SELECT asset,
        unnest(generate_series(min(date_jour), max(date_jour), INTERVAL 1 DAY))::DATE AS date_jour
    FROM closes
    GROUP BY asset
), moves AS (
    SELECT asset, date_jour,
           close_price / lag(close_price) OVER (PARTITION BY asset ORDER BY date_jour) AS growth
    FROM calendar ASOF JOIN closes USING (asset, date_jour)
    QUALIFY growth IS NOT NULL
), days AS (
    SELECT watchlist_id, date_jour,
           sum((1 - growth) * 100 / n_assets) AS loss, sum(1 / n_assets) AS priced
    FROM listed JOIN moves USING (asset)
    GROUP BY ALL
), tails AS (
    SELECT *, count(*) OVER list::INT AS n_days, avg(priced) OVER list AS priced_share
    FROM days
    WINDOW list AS (PARTITION BY watchlist_id)
    QUALIFY row_number() OVER (PARTITION BY watchlist_id ORDER BY loss DESC) <= ceil(n_days / 20)
)
SELECT watchlist_id, n_assets, coalesce(n_days, 0) AS n_days, priced_share,
       min(loss) AS value_at_risk_pct, avg(loss) AS shortfall_pct, max(loss) AS worst_loss_pct
FROM (SELECT DISTINCT watchlist_id, n_assets FROM listed) LEFT JOIN tails USING (watchlist_id)
GROUP BY ALL
