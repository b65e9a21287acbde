WITH members AS (
    SELECT *
    FROM {{daily_closes}} SEMI JOIN tracked_assets USING (asset)
    WHERE previous_vol > 0
    QUALIFY row_number() OVER (PARTITION BY date_jour ORDER BY previous_vol DESC, asset) <= 10
), daily AS (
    SELECT date_jour, count(*)::INTEGER AS n_members,
           sum((close_price / previous_close - 1) * previous_vol) / sum(previous_vol) AS day_return
    FROM members
    GROUP BY date_jour
)
SELECT *, 100 * product(1 + day_return) OVER (ORDER BY date_jour) AS index_level
FROM daily
