WITH feed AS (
    SELECT asset, exact_time, max(tick_id) AS tick_id, arg_max(price, tick_id) AS price
    FROM {{usable_ticks}}
    GROUP BY ALL
), holes AS (
    SELECT asset, exact_time, count(*) AS n_snapshots
    FROM {{gold_to_quotes}}
    WHERE exact_time IS NOT NULL AND (price IS NULL OR price <= 0)
    GROUP BY ALL
), matched AS (
    SELECT holes.*, tick_id, price,
           (epoch_us(holes.exact_time) - epoch_us(feed.exact_time)) / 1e6 AS age
    FROM holes ASOF LEFT JOIN feed
        ON holes.asset = feed.asset AND holes.exact_time >= feed.exact_time
)
SELECT asset, exact_time, n_snapshots,
       CASE WHEN age <= 3600 THEN tick_id END AS tick_id,
       CASE WHEN age <= 3600 THEN price END AS patched_price,
       CASE WHEN age <= 3600 THEN age END AS age_seconds
FROM matched
