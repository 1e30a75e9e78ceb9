-- uses: ranked_returns
SELECT report_year, report_month, fund_name, return_rank, rate_of_return FROM ranked_returns WHERE return_rank <= 3
