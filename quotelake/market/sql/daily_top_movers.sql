SELECT date_jour, if(pct_change > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY date_jour, side
                           ORDER BY abs(pct_change) DESC, asset))::INTEGER AS place,
       asset, close_price, pct_change
FROM {{daily_closes}}
WHERE pct_change <> 0
QUALIFY place <= 5
