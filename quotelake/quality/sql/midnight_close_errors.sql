SELECT asset, exact_time::DATE AS date_jour,
       last(price ORDER BY exact_time, tick_id)
           FILTER (valid_from <= midnight AND coalesce(valid_to > midnight, true))
           AS midnight_close,
       last(price ORDER BY exact_time, tick_id) FILTER (valid_to IS NULL) AS final_close,
       (midnight_close - final_close) / final_close * 100 AS error_pct
FROM (SELECT *, (exact_time::DATE + 1)::TIMESTAMP AS midnight FROM {{quote_version_history}})
WHERE exact_time IS NOT NULL AND price > 0
GROUP BY asset, date_jour
HAVING midnight_close IS DISTINCT FROM final_close
