-- uses: fund_performance
SELECT *, report_year * 12 + report_month AS month_no,
       count(*) OVER (PARTITION BY report_year, report_month) AS funds,
       median(rate_of_return) OVER (PARTITION BY report_year, report_month) AS peer_return,
       (rank() OVER (PARTITION BY report_year, report_month ORDER BY rate_of_return DESC))::INT AS return_rank
FROM fund_performance
WHERE rate_of_return IS NOT NULL
