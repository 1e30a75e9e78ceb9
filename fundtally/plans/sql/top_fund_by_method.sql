-- uses: fund_performance, fund_performance_last_available, fund_performance_reported_mv
WITH winners AS (
    SELECT report_year, report_month, fund_name, rate_of_return, method
    FROM (SELECT *, 'month_prices' AS method FROM fund_performance
          UNION ALL BY NAME
          SELECT *, 'last_available' AS method FROM fund_performance_last_available
          UNION ALL BY NAME
          SELECT *, 'reported_values' AS method FROM fund_performance_reported_mv)
    QUALIFY rate_of_return = max(rate_of_return) OVER (PARTITION BY method, report_year, report_month)
)
SELECT *, (count(*) OVER (PARTITION BY fund_name, report_year, report_month))::INT AS methods_won FROM winners
