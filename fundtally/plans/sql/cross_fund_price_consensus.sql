-- uses: positions, report_month_prices
WITH votes AS (
    SELECT instrument_id, report_year, report_month, max(price) AS price,
           median(max(price)) OVER (PARTITION BY instrument_id, report_year, report_month) AS median_price
    FROM positions
    WHERE price > 0 AND instrument_id IS NOT NULL
    GROUP BY instrument_id, report_year, report_month, fund_name
)
SELECT instrument_id, report_year, report_month, count(*) AS funds,
       min(price) AS low_price, median_price, max(price) AS high_price,
       count(*) FILTER (abs(price - median_price) > 0.01 * median_price) AS dissenting_funds, eom_price AS ref_price
FROM votes
LEFT JOIN report_month_prices USING (instrument_id, report_year, report_month)
GROUP BY ALL
HAVING count(*) >= 3
