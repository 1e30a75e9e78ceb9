-- uses: ranked_returns
WITH compounded AS (
    SELECT r.fund_name, r.report_year, r.report_month, product(1 + p.rate_of_return) AS growth,
           product(1 + p.rate_of_return) FILTER (p.report_year = r.report_year) AS year_growth,
           CASE WHEN count(*) FILTER (p.month_no > r.month_no - 3) = 3
                THEN product(1 + p.rate_of_return) FILTER (p.month_no > r.month_no - 3) END AS growth_3m
    FROM ranked_returns AS r
    JOIN ranked_returns AS p ON p.fund_name = r.fund_name AND p.month_no <= r.month_no
    GROUP BY ALL
)
SELECT *, 1 - growth / peak AS drawdown
FROM (SELECT *, greatest(1, max(growth) OVER (PARTITION BY fund_name ORDER BY report_year, report_month)) AS peak
      FROM compounded)
