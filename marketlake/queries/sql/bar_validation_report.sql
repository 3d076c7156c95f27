-- The JVM writes a fraction from ten million on with an exponent, and the report shows it so.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(raw_value, '\d{8,}\.\d+')
         THEN raw_value[1] || '.' || rtrim(replace(raw_value[2:], '.', ''), '0')
              || 'E' || (strpos(raw_value, '.') - 2)
         ELSE raw_value END AS raw_value
)
FROM @field_problems
