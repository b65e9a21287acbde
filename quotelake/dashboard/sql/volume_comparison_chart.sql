SELECT exact_time, bitcoin_vol, ethereum_vol,
       format('${:,.0f}', bitcoin_vol) AS bitcoin_label,
       format('${:,.0f}', ethereum_vol) AS ethereum_label
FROM {{timed_silver}}
QUALIFY count(*) OVER () >= 2
