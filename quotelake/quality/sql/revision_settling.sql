WITH finals AS (
    SELECT tick_id, revised_at, is_delete
    FROM {{utc_revisions}}
    QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY revised_at DESC, revision_id DESC) = 1
), delays AS (
    SELECT DISTINCT tick_id, source, is_delete,
           (epoch_us(revised_at) - epoch_us(received_at)) / 1e6 AS delay
    FROM {{utc_ticks}} LEFT JOIN finals USING (tick_id)
)
SELECT source, count(*) AS n_ticks, count(delay) AS n_revised,
       count(*) FILTER (is_delete) AS n_withdrawn,
       count(*) FILTER (delay > 3600) AS n_unsettled_1h,
       count(*) FILTER (delay > 86400) AS n_unsettled_24h,
       count(*) FILTER (delay > 7 * 86400) AS n_unsettled_7d,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY source
