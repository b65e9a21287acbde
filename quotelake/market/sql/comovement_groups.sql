WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([asset_a, asset_b]) AS origin, unnest([asset_b, asset_a]) AS target
    FROM {{return_correlations}}
    WHERE correlation >= 0.75
), reachable(asset, other) AS (
    SELECT asset, asset FROM tracked_assets
    UNION
    SELECT asset, target FROM reachable JOIN links ON origin = other
)
SELECT asset, min(other) AS group_asset, count(*)::INTEGER AS group_size
FROM reachable
GROUP BY asset
