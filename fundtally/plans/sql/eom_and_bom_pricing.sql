-- uses: month_prices
SELECT price_year, price_month, instrument_id, eom_price, bom_price FROM month_prices
