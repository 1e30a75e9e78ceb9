-- uses: day_prices
SELECT days.instrument_id, value_date, price, price_date AS source_date, (value_date - price_date)::INT AS age_days
FROM (SELECT instrument_id,
             unnest(generate_series(min(price_date), last_day(max(price_date)), INTERVAL 1 DAY))::DATE AS value_date
      FROM day_prices
      GROUP BY instrument_id) AS days
ASOF JOIN day_prices ON days.instrument_id = day_prices.instrument_id AND value_date >= price_date
WHERE isodow(value_date) <= 5
