-- uses: day_prices
SELECT instrument_id, price_date, price, previous_price, next_price,
       CASE WHEN price > previous_price THEN 'up' ELSE 'down' END AS direction,
       last_day(previous_date) <> last_day(price_date) OR last_day(next_date) <> last_day(price_date) AS month_edge
FROM (SELECT *, lag(price) OVER history AS previous_price, lead(price) OVER history AS next_price,
             lag(price_date) OVER history AS previous_date, lead(price_date) OVER history AS next_date
      FROM day_prices
      WHERE price > 0
      WINDOW history AS (PARTITION BY instrument_id ORDER BY price_date))
WHERE price > 1.5 * previous_price AND price > 1.5 * next_price
   OR previous_price > 1.5 * price AND next_price > 1.5 * price
