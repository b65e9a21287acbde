WITH shares AS (
    SELECT *,
           row_number() OVER (ORDER BY exact_time DESC, bitcoin_price DESC, bitcoin_vol DESC,
                                       ethereum_price DESC, ethereum_vol DESC) AS row_no,
           bitcoin_price / nullif(max(bitcoin_price) OVER (), 0) * 100 AS bitcoin_share,
           ethereum_price / nullif(max(ethereum_price) OVER (), 0) * 100 AS ethereum_share
    FROM {{timed_silver}}
)
SELECT row_no::INTEGER AS row_no,
       strftime(exact_time, '%Y-%m-%d %H:%M:%S') AS time_label,
       format('${:,.2f}', bitcoin_price) AS bitcoin_price_label,
       format('${:,.2f}', ethereum_price) AS ethereum_price_label,
       (SELECT {{abbreviated_volume}} FROM (SELECT bitcoin_vol AS volume)) AS bitcoin_vol_label,
       (SELECT {{abbreviated_volume}} FROM (SELECT ethereum_vol AS volume)) AS ethereum_vol_label,
       format('{:.1f}%', if(bitcoin_share > 100, 100, bitcoin_share)) AS bitcoin_bar,
       format('{:.1f}%', if(ethereum_share > 100, 100, ethereum_share)) AS ethereum_bar
FROM shares
WHERE row_no <= 10 AND exact_time IS NOT NULL
