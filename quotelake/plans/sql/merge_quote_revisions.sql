SELECT DISTINCT tick_id, asset, source, exact_time, price, vol, NULL::BIGINT AS revision_id
FROM {{utc_ticks}} ANTI JOIN quote_revisions USING (tick_id)
UNION ALL
SELECT tick_id, asset, source, exact_time, price, vol, revision_id
FROM {{utc_revisions}}
QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY revised_at DESC, revision_id DESC) = 1
    AND NOT is_delete
