WITH records AS (
    SELECT tick_id, asset, exact_time, price
    FROM {{usable_ticks}}
    QUALIFY price > coalesce(max(price) OVER (PARTITION BY asset ORDER BY exact_time, tick_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT *, lag(price) OVER series AS previous_high, lag(exact_time) OVER series AS previous_high_time
FROM records
WINDOW series AS (PARTITION BY asset ORDER BY price)
