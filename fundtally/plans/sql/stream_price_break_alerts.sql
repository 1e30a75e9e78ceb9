-- uses: offered_positions, report_month_prices
SELECT file_name, fund_name, report_year, report_month, instrument_id,
       price AS fund_price, eom_price AS ref_price, price - eom_price AS price_break
FROM offered_positions
JOIN report_month_prices USING (instrument_id, report_year, report_month)
WHERE abs(price - eom_price) > 0.01 * abs(eom_price)
