-- uses: file_funds, file_name_dates
SELECT file_name,
       CASE WHEN fund_name IS NULL THEN 'unknown_fund'
            WHEN dates IS NULL THEN 'no_rule'
            WHEN dates = 0 THEN 'no_date'
            WHEN dates > 1 THEN 'multiple_dates'
            WHEN report_date IS NULL THEN 'invalid_date'
            ELSE 'ok' END AS status,
       fund_name, report_date, (report_date - DATE '1970-01-01')::BIGINT * 86400 AS report_ts
FROM file_funds
LEFT JOIN file_name_dates USING (file_name, date_format)
