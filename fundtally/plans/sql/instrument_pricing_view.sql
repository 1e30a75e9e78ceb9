-- uses: combined_instrument_pricing
SELECT replace(financial_type, 'Bonds', 'Bond') AS financial_type,
       instrument_id, price,
       (price_date - DATE '1970-01-01')::BIGINT * 86400 AS price_ts,
       day(price_date)::INT AS price_day, month(price_date)::INT AS price_month, year(price_date)::INT AS price_year
FROM combined_instrument_pricing
