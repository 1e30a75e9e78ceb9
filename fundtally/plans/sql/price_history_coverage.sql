-- uses: day_prices
SELECT instrument_id, min(price_date) AS first_date, max(price_date) AS last_date,
       sum(quotes)::BIGINT AS quotes, count(*) AS priced_days, count(*) FILTER (prices > 1) AS conflicting_days,
       (date_diff('month', min(price_date), max(price_date)) + 1 - count(DISTINCT last_day(price_date)))::INT
           AS missing_months,
       max(gap)::INT AS longest_gap_days
FROM (SELECT *, price_date - lag(price_date) OVER (PARTITION BY instrument_id ORDER BY price_date) AS gap
      FROM day_prices)
GROUP BY instrument_id
