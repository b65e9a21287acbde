SELECT grain, asset, date_trunc(grain, exact_time)::TIMESTAMP AS period_start,
       first(price ORDER BY exact_time, tick_id) AS open_price,
       max(price) AS high_price,
       min(price) AS low_price,
       last(price ORDER BY exact_time, tick_id) AS close_price,
       last(vol ORDER BY exact_time, tick_id) AS close_vol,
       count(*) AS n_ticks
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM {{usable_ticks}})
GROUP BY ALL
