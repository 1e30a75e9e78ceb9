-- uses: successive_holdings, report_month_prices
WITH trades AS (
    SELECT *, CASE WHEN eom_price > 0 THEN (quantity - previous_quantity) * eom_price END AS trade
    FROM successive_holdings
    LEFT JOIN report_month_prices USING (instrument_id, report_year, report_month)
)
SELECT fund_name, report_year, report_month, count(*) - count(trade) AS unvalued_holdings,
       coalesce(sum(trade) FILTER (trade > 0), 0) AS bought_value,
       coalesce(-sum(trade) FILTER (trade < 0), 0) AS sold_value,
       coalesce(sum((abs(quantity) + abs(previous_quantity)) / 2 * eom_price) FILTER (trade IS NOT NULL), 0)
           AS average_value,
       least(bought_value, sold_value) / nullif(average_value, 0) AS turnover
FROM trades
GROUP BY fund_name, report_year, report_month
