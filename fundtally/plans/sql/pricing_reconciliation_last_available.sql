-- uses: positions, day_prices
SELECT fund_name, financial_type, p.instrument_id, report_year, report_month, p.price AS fund_price,
       d.price_date AS ref_date, d.price AS ref_price, p.price - d.price AS price_break
FROM positions AS p
ASOF LEFT JOIN day_prices AS d ON p.instrument_id = d.instrument_id AND last_day(month_start) >= d.price_date
