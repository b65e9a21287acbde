WITH ticks AS (
    SELECT DISTINCT * FROM {{utc_ticks}}
), entries AS (
    SELECT *, false AS is_delete, received_at AS valid_from FROM ticks
    UNION ALL BY NAME
    SELECT revisions.*, greatest(revised_at, received_at) AS valid_from
    FROM {{utc_revisions}} revisions LEFT JOIN ticks USING (tick_id)
)
SELECT tick_id, (row_number() OVER history)::INTEGER AS version_no, asset, exact_time, price, vol,
       valid_from, lead(valid_from) OVER history AS valid_to
FROM entries
WINDOW history AS (PARTITION BY tick_id ORDER BY revised_at NULLS FIRST, revision_id)
QUALIFY NOT is_delete
