-- uses: positions, report_month_prices
SELECT fund_name, report_year, report_month, count(eom_date) AS matched_positions,
       count(*) - count(eom_date) AS waiting_positions, count(*) FILTER (price <> eom_price) AS breaks,
       coalesce(sum(abs(price - eom_price)), 0) AS gross_break
FROM positions
LEFT JOIN report_month_prices USING (instrument_id, report_year, report_month)
GROUP BY ALL
