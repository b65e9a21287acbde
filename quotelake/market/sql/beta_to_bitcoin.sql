WITH daily AS {{daily_returns}}, pairs AS (
    SELECT own.asset, own.log_return AS y, bitcoin.log_return AS x
    FROM daily own JOIN daily bitcoin USING (date_jour)
    WHERE own.asset <> 'bitcoin' AND bitcoin.asset = 'bitcoin'
)
SELECT asset, count(*)::INTEGER AS n_days,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       avg(y) - beta * avg(x) AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM pairs
GROUP BY asset
HAVING n_days >= 10
