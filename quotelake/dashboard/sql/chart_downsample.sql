WITH bucketed AS (
    SELECT tick_id, asset,
           (100 * (micros - min(micros) OVER chart)
                // (max(micros) OVER chart - min(micros) OVER chart + 1))::INTEGER AS bucket,
           exact_time, price
    FROM (SELECT *, epoch_us(exact_time)::HUGEINT AS micros FROM {{usable_ticks}})
    WINDOW chart AS (PARTITION BY asset)
)
SELECT *
FROM bucketed
WINDOW pixel AS (PARTITION BY asset, bucket)
QUALIFY 1 IN (row_number() OVER (pixel ORDER BY exact_time, tick_id),
              row_number() OVER (pixel ORDER BY exact_time DESC, tick_id DESC),
              row_number() OVER (pixel ORDER BY price, exact_time, tick_id),
              row_number() OVER (pixel ORDER BY price DESC, exact_time, tick_id))
