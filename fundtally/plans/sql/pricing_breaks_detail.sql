-- uses: priced_positions
SELECT fund_name, financial_type, instrument_id, report_year, report_month,
       eom_date AS ref_date, eom_price AS ref_price, price AS fund_price, quantity,
       price - eom_price AS price_break, (price - eom_price) * quantity AS value_impact
FROM priced_positions
