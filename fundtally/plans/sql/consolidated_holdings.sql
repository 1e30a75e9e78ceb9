-- uses: holdings, report_month_prices
SELECT instrument_id, report_year, report_month, count(*) AS funds,
       coalesce(sum(quantity) FILTER (quantity > 0), 0) AS long_quantity,
       coalesce(sum(quantity) FILTER (quantity < 0), 0) AS short_quantity,
       first(fund_name ORDER BY abs(quantity) DESC, fund_name) AS largest_holder,
       (long_quantity + short_quantity) * max(eom_price) AS net_value
FROM holdings
LEFT JOIN report_month_prices USING (instrument_id, report_year, report_month)
WHERE quantity <> 0
GROUP BY instrument_id, report_year, report_month
