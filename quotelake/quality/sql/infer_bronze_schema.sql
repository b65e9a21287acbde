WITH RECURSIVE members(stored_at, path, member) AS (
    SELECT stored_at, NULL::VARCHAR, document::JSON FROM {{parsed_objects}} WHERE is_envelope
    UNION ALL
    SELECT stored_at, concat_ws('.', path, unnest(json_keys(member))), unnest(member -> '$.*')
    FROM members
    WHERE json_type(member) = 'OBJECT'
), paths AS (
    SELECT path,
           list(DISTINCT json_type(member)) FILTER (json_type(member) <> 'NULL') AS kinds,
           count(*) AS n_present,
           count(*) FILTER (json_type(member) = 'NULL') AS n_null,
           min(stored_at) AS first_stored_at,
           max(stored_at) AS last_stored_at
    FROM members
    WHERE path IS NOT NULL
    GROUP BY path
)
SELECT path,
       CASE WHEN kinds = ['OBJECT'] THEN 'struct'
            WHEN kinds = ['ARRAY'] THEN 'array'
            WHEN kinds = ['BOOLEAN'] THEN 'boolean'
            WHEN kinds <@ ['BIGINT', 'UBIGINT'] THEN 'bigint'
            WHEN kinds <@ ['BIGINT', 'UBIGINT', 'DOUBLE'] THEN 'double'
            ELSE 'string' END AS inferred_type,
       n_present, n_null, first_stored_at, last_stored_at
FROM paths
