-- uses: file_lines
WITH headers AS (
    SELECT file_name,
           [translate(trim(field, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') FOR field IN fields]
               AS names,
           ['FINANCIAL TYPE', 'SYMBOL', 'SECURITY NAME', 'ISIN', 'PRICE', 'QUANTITY', 'REALISED P/L', 'MARKET VALUE']
               AS expected
    FROM file_lines
    WHERE is_header
), unified AS (
    SELECT *, [CASE WHEN name = 'SEDOL' THEN 'ISIN' ELSE name END FOR name IN names] AS found FROM headers
)
SELECT file_name,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN found = expected THEN 'ok'
            WHEN found[1:8] = expected THEN 'extra_columns'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            ELSE 'unrecognised' END AS status,
       CASE WHEN names[4] IN ('ISIN', 'SEDOL') THEN names[4] END AS identifier_kind,
       coalesce(len(names), 0)::INT AS header_fields,
       (SELECT count(*) FROM file_lines AS l WHERE l.file_name = f.file_name AND NOT is_header) AS data_lines
FROM feed_files AS f
LEFT JOIN unified USING (file_name)
