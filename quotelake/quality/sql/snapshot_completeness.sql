WITH gaps AS (
    SELECT asset, slot_start,
           lag(slot_start) OVER (PARTITION BY asset ORDER BY slot_start)
               + INTERVAL 15 MINUTE AS gap_start,
           coalesce(date_diff('minute', gap_start, slot_start) // 15, 0) AS gap
    FROM {{quarter_hour_snapshots}}
)
SELECT asset, (count(*) + sum(gap))::BIGINT AS n_expected, count(*) AS n_filled,
       count(*) FILTER (gap > 0) AS n_gaps, max(gap) AS longest_gap_slots,
       first(gap_start ORDER BY gap DESC, gap_start) FILTER (gap > 0) AS longest_gap_start
FROM gaps
GROUP BY asset
