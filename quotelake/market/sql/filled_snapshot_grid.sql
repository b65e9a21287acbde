WITH repeated AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS slots_stale,
           max(slot_start) OVER (PARTITION BY asset) AS final_slot
    FROM {{quarter_hour_snapshots}}
), shifted AS (
    SELECT * REPLACE (slot_start + slots_stale * INTERVAL 15 MINUTE AS slot_start) FROM repeated
)
SELECT asset, slot_start, price, vol, slots_stale
FROM shifted
WHERE slot_start <= final_slot
QUALIFY slots_stale = min(slots_stale) OVER (PARTITION BY asset, slot_start)
