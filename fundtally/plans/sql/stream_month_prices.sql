-- uses: month_prices
SELECT * FROM month_prices
