-- uses: combined_instrument_pricing
SELECT instrument_id, price_date, max(price) AS price, count(*) AS quotes, count(DISTINCT price) AS prices
FROM combined_instrument_pricing
WHERE instrument_id IS NOT NULL AND price_date IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
