-- uses: combined_instrument_pricing
SELECT year(price_date)::INT AS price_year, month(price_date)::INT AS price_month, instrument_id, price_date,
       min(price_date) OVER month AS bom_date, first_value(price) OVER month AS bom_price,
       max(price_date) OVER month AS eom_date, last_value(price) OVER month AS eom_price,
       count(*) OVER month AS quotes
FROM combined_instrument_pricing
WHERE instrument_id IS NOT NULL AND price_date IS NOT NULL
WINDOW month AS (PARTITION BY instrument_id, last_day(price_date) ORDER BY price_date, price NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
