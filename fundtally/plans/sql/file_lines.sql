-- The non-blank lines of every file, split into fields.
SELECT file_name, arrived_at, line_no, line, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)] AS fields
FROM (SELECT file_name, arrived_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT *, string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines FROM feed_files))
WHERE trim(line, ' ') <> ''
