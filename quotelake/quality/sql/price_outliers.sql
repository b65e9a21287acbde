WITH compared AS (
    SELECT *, median(price) OVER same_day AS median_price, abs(price - median_price) AS deviation
    FROM {{usable_ticks}}
    WINDOW same_day AS (PARTITION BY asset, date_jour)
    QUALIFY count(*) OVER same_day >= 5
)
SELECT tick_id, asset, exact_time, price, median_price,
       median(deviation) OVER (PARTITION BY asset, date_jour) AS mad
FROM compared
QUALIFY deviation > 6 * mad AND deviation > 0.05 * median_price
