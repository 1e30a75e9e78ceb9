SELECT file_name, arrived_at, csv_text, fund_name, date_format
FROM (SELECT *, try(url_decode(replace(replace(replace(
                    regexp_replace(split_part(file_name, '.', 1), '%([0-9A-Fa-f]{2})', '.\1', 'g'),
                    '%', '%25'), '.', '%'), '+', '%2B'))) AS stem
      FROM feed_files)
LEFT JOIN feed_rules
       ON fund_name = regexp_replace(
              replace(replace(replace(replace(replace(
                  stem, 'Fund', ''), 'mend-report', ''), 'Report-of-', ''), 'rpt-', ''), 'TT_monthly_', ''),
              '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
