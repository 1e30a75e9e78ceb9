-- uses: positions, report_month_prices
SELECT * FROM positions JOIN report_month_prices USING (instrument_id, report_year, report_month)
