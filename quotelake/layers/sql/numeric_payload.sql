-- The enclosing row's raw_payload if it is an object of objects of numbers, otherwise null.
SELECT CASE WHEN json_type(raw_payload) = 'OBJECT'
             AND json_type(raw_payload, '$.*') <@ ['OBJECT', 'NULL']
             AND json_type(raw_payload, '$.*.*') <@ ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL']
            THEN raw_payload END
