SELECT asset, tick_id, exact_time, price, vol, revision_id IS NOT NULL AS is_revised
FROM {{merge_quote_revisions}}
WHERE exact_time IS NOT NULL AND price > 0
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY exact_time DESC, tick_id DESC) = 1
