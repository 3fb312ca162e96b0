CASE WHEN $1 NOT LIKE '0000%' AND regexp_full_match(
    $1, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?'
) THEN
    try_cast(regexp_extract($1, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
    - CASE WHEN regexp_matches($1, '[+-]\d\d:\d\d$')
        THEN to_minutes(try_cast($1[-6:-4] AS INT) * 60 + try_cast($1[-6] || $1[-2:] AS INT))
        ELSE INTERVAL 0 MINUTE
    END
END
