-- uses: ranked_returns
SELECT fund_name, report_year, report_month, rate_of_return, funds, return_rank,
       (4 * (return_rank - 1) // funds + 1)::INT AS quartile,
       (SELECT p.return_rank FROM ranked_returns AS p WHERE p.fund_name = r.fund_name AND p.month_no = r.month_no - 1)
           AS previous_rank,
       (count(*) FILTER (return_rank = 1) OVER (PARTITION BY fund_name ORDER BY month_no))::INT AS wins_so_far
FROM ranked_returns AS r
