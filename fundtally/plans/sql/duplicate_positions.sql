-- uses: positions
SELECT fund_name, report_year, report_month, instrument_id,
       row_count, distinct_rows, market_value, distinct_market_value
FROM (SELECT fund_name, report_year, report_month, instrument_id,
             count(*) AS row_count, sum(market_value) AS market_value
      FROM positions
      GROUP BY ALL)
JOIN (SELECT fund_name, report_year, report_month, instrument_id,
             count(*) AS distinct_rows, sum(market_value) AS distinct_market_value
      FROM (SELECT DISTINCT * FROM positions)
      GROUP BY ALL) USING (fund_name, report_year, report_month, instrument_id)
WHERE row_count > 1
