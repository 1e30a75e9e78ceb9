-- uses: material_breaks
SELECT fund_name, instrument_id, min(month_start) AS start_month, max(month_start) AS end_month,
       count(DISTINCT month_start)::INT AS month_count, max(abs(price_break)) AS largest_break
FROM (SELECT *, report_year * 12 + report_month
                - dense_rank() OVER (PARTITION BY fund_name, instrument_id ORDER BY month_start) AS streak
      FROM material_breaks)
GROUP BY fund_name, instrument_id, streak
HAVING month_count >= 3
