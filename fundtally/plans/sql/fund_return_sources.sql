-- uses: fund_aggregated_market_value, priced_positions
WITH whole AS (
    SELECT fund_name, report_year, report_month, sum(abs(market_value)) AS gross_value FROM positions GROUP BY ALL
), priced AS (
    SELECT fund_name, report_year, report_month, coalesce(sum(abs(market_value)), 0) AS covered,
           coalesce(sum((price - eom_price) * quantity), 0) AS mispricing
    FROM priced_positions
    GROUP BY ALL
)
SELECT fund_name, report_year, report_month, (mv_end - mv_start + realised_pl) / nullif(mv_start, 0) AS rate_of_return,
       (mv_end - mv_start) / mv_start AS price_return, realised_pl / mv_start AS realised_return,
       mispricing / mv_start AS own_price_effect, covered / nullif(gross_value, 0) AS covered_share
FROM fund_aggregated_market_value
JOIN whole USING (fund_name, report_year, report_month)
JOIN priced USING (fund_name, report_year, report_month)
WHERE rate_of_return IS NOT NULL
