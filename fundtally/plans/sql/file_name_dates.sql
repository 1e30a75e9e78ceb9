WITH formats AS (
    SELECT file_name,
           unnest(['dd-MM-yyyy', 'dd_MM_yyyy', 'MM_dd_yyyy', 'MM-dd-yyyy', 'yyyy-MM-dd', 'yyyyMMdd']) AS date_format,
           unnest(range(6)) AS preference
    FROM feed_files
), found AS (
    SELECT *, regexp_extract_all(file_name, regexp_replace(date_format, '[dMy]', '[0-9]', 'g')) AS pieces FROM formats
)
SELECT file_name, date_format, preference, len(pieces) AS dates,
       CASE WHEN len(pieces) = 1
            THEN try_cast(nullif(substr(pieces[1], strpos(date_format, 'yyyy'), 4), '0000')
                          || '-' || substr(pieces[1], strpos(date_format, 'MM'), 2)
                          || '-' || substr(pieces[1], strpos(date_format, 'dd'), 2) AS DATE) END AS report_date
FROM found
