WITH ticks AS (
    SELECT DISTINCT *, max(received_at) OVER ()::DATE - 29 AS cutoff FROM {{utc_ticks}}
)
SELECT tick_id, asset, source, exact_time, price, vol
FROM ticks
WHERE exact_time IS NULL OR exact_time >= cutoff
UNION ALL
SELECT tick_id, asset, source, exact_time, price, vol
FROM ticks
WHERE exact_time < cutoff AND price > 0
QUALIFY row_number() OVER (PARTITION BY asset, date_trunc('hour', exact_time)
                           ORDER BY exact_time DESC, tick_id DESC) = 1
