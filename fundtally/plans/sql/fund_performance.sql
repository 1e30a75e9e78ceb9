-- uses: fund_aggregated_market_value
SELECT report_year, report_month, fund_name, (mv_end - mv_start + realised_pl) / nullif(mv_start, 0) AS rate_of_return
FROM fund_aggregated_market_value
