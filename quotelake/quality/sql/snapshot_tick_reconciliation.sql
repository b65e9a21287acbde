WITH feed AS (
    SELECT asset, exact_time, arg_max(price, tick_id) AS price FROM {{usable_ticks}} GROUP BY ALL
), polled AS (
    SELECT * FROM {{gold_to_quotes}} WHERE exact_time IS NOT NULL AND price IS NOT NULL
), checks AS (
    SELECT polled.asset, polled.exact_time::DATE AS date_jour,
           CASE WHEN feed.exact_time >= polled.exact_time - INTERVAL 1 HOUR
                THEN abs(polled.price - feed.price) / feed.price * 100 END AS deviation
    FROM polled ASOF LEFT JOIN feed
        ON polled.asset = feed.asset AND polled.exact_time >= feed.exact_time
)
SELECT asset, date_jour, count(*) AS n_checks, count(*) - count(deviation) AS n_no_tick,
       count(*) FILTER (deviation > 1) AS n_mismatch, max(deviation) AS max_deviation_pct
FROM checks
GROUP BY asset, date_jour
