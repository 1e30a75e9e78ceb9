-- uses: file_funds, file_name_dates
WITH tried AS (
    SELECT fund_name, f.date_format AS rule, d.date_format, preference, count(*) AS files, count(report_date) AS fitting
    FROM file_funds AS f
    JOIN file_name_dates AS d USING (file_name)
    WHERE fund_name IS NOT NULL
    GROUP BY ALL
)
SELECT fund_name, files, CASE WHEN fitting > 0 THEN date_format END AS best_format, fitting AS files_fitting,
       fitting > 0 AND count(*) OVER (PARTITION BY fund_name, fitting) > 1 AS ambiguous,
       fitting > 0 AND date_format IS NOT DISTINCT FROM rule AS matches_rule
FROM tried
QUALIFY row_number() OVER (PARTITION BY fund_name ORDER BY fitting DESC, preference) = 1
