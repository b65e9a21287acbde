SELECT object_key, asset, source, exact_time,
       (measures ->> 'usd')::DOUBLE AS price,
       (measures ->> 'usd_24h_vol')::DOUBLE AS vol
FROM (
    SELECT *, unnest(json_keys(payload)) AS asset, unnest(payload -> '$.*') AS measures
    FROM {{parsed_objects}}
    WHERE is_envelope
)
