-- uses: day_prices
SELECT instrument_id, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS priced_days, price
FROM (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY price_date)
                - row_number() OVER (PARTITION BY instrument_id, price ORDER BY price_date) AS run
      FROM day_prices)
GROUP BY instrument_id, price, run
HAVING count(*) >= 5
