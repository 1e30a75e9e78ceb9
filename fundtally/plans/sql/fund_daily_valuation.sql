-- uses: positions, day_prices
SELECT fund_name, value_date, sum(quantity * d.price) AS fund_value, count(quantity * d.price) AS valued_positions,
       count(*) - count(quantity * d.price) AS unvalued_positions
FROM (SELECT fund_name, instrument_id, quantity,
             unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS value_date
      FROM positions) AS p
ASOF LEFT JOIN day_prices AS d ON p.instrument_id = d.instrument_id AND value_date >= price_date
WHERE isodow(value_date) <= 5
GROUP BY ALL
