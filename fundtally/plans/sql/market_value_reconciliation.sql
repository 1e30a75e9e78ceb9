-- uses: priced_positions
SELECT fund_name, report_year, report_month, count(*) AS positions, sum(market_value) AS reported_value,
       sum(price * quantity) AS own_price_value, sum(eom_price * quantity) AS reference_value,
       count(*) FILTER (abs(market_value - price * quantity) > 1) AS inconsistent
FROM priced_positions
WHERE price + quantity + market_value + eom_price IS NOT NULL
GROUP BY ALL
