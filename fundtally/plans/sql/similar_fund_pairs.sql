-- uses: positions
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY fund_name, report_year, report_month) AS size
    FROM (SELECT DISTINCT fund_name, report_year, report_month, instrument_id
          FROM positions
          WHERE instrument_id IS NOT NULL AND quantity <> 0)
    QUALIFY size >= 5
)
SELECT report_year, report_month, a.fund_name AS fund_a, b.fund_name AS fund_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members AS a
JOIN members AS b USING (report_year, report_month, instrument_id)
WHERE a.fund_name < b.fund_name
GROUP BY report_year, report_month, a.fund_name, b.fund_name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
