-- uses: month_prices
SELECT instrument_id, price_year AS report_year, price_month AS report_month, bom_price, eom_date, eom_price
FROM month_prices
