WITH ticks AS {{usable_ticks}}, rates AS (
    SELECT exact_time AS rate_time, arg_max(price, tick_id) AS rate
    FROM ticks
    WHERE asset = 'bitcoin'
    GROUP BY ALL
)
SELECT tick_id, asset, exact_time,
       CASE WHEN rate_time >= exact_time - INTERVAL 1 HOUR THEN rate END AS bitcoin_price,
       price / bitcoin_price AS price_btc
FROM ticks ASOF LEFT JOIN rates ON exact_time >= rate_time
WHERE asset <> 'bitcoin'
