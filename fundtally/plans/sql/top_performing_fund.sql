-- uses: fund_performance
SELECT *
FROM fund_performance
QUALIFY rate_of_return IS NOT DISTINCT FROM max(rate_of_return) OVER (PARTITION BY report_year, report_month)
