coalesce(
    json_type($1) = 'OBJECT'
    AND json_type($1, '$.user_id') = 'VARCHAR'
    AND json_type($1, '$.event_type') = 'VARCHAR'
    AND json_type($1, '$.timestamp') = 'VARCHAR'
    AND coalesce(json_type($1, '$.session_id'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type($1, '$.page_url'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type($1, '$.device'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type($1, '$.ip_address'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type($1, '$.metadata'), 'NULL') IN ('OBJECT', 'NULL'),
    false
)
