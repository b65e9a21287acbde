WITH published AS (
    SELECT asset, date_jour, count(*) AS n, max(price) AS old_high,
           last(price ORDER BY exact_time, tick_id) AS old_close
    FROM {{usable_ticks}}
    GROUP BY ALL
), revised AS (
    SELECT asset, exact_time::DATE AS date_jour, count(*) AS n, max(price) AS new_high,
           last(price ORDER BY exact_time, tick_id) AS new_close
    FROM {{merge_quote_revisions}}
    WHERE exact_time IS NOT NULL AND price > 0
    GROUP BY ALL
)
SELECT asset, date_jour, coalesce(published.n, 0) AS old_count, coalesce(revised.n, 0) AS new_count,
       old_high, new_high, old_close, new_close
FROM published FULL JOIN revised USING (asset, date_jour)
WHERE old_count <> new_count OR old_high <> new_high OR old_close <> new_close
