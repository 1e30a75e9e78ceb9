-- uses: positions
SELECT fund_name, report_year, report_month, month_start, instrument_id,
       list_sum(list_sort(list(quantity))) AS quantity, sum(market_value) AS market_value,
       list_sum(list_sort(list(abs(market_value)))) AS exposure
FROM positions
WHERE instrument_id IS NOT NULL
GROUP BY ALL
