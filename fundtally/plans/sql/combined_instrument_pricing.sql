SELECT CASE WHEN regexp_full_match(price_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND price_date NOT LIKE '0000%'
            THEN try_strptime(price_date, '%Y-%m-%d')::DATE END AS price_date,
       isin AS instrument_id, price, 'Government Bonds' AS financial_type
FROM bond_prices
UNION ALL
SELECT CASE WHEN regexp_full_match(price_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND price_date NOT LIKE '%0000'
            THEN try_strptime(price_date, '%m/%d/%Y')::DATE END,
       symbol, price, 'Equities'
FROM equity_prices
