SELECT ingestion_timestamp, source, measures.*
FROM {{parsed_objects}}, LATERAL {{payload_measures}} measures
WHERE is_envelope
