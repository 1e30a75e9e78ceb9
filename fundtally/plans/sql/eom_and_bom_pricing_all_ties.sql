-- uses: quotes_with_month_edges
SELECT price_year, price_month, instrument_id, eom_price, bom_price
FROM quotes_with_month_edges
WHERE price_date = eom_date
