-- uses: file_lines
SELECT *, [CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN field::DOUBLE END FOR field IN fields] AS numbers
FROM file_lines
WHERE NOT is_header
