-- uses: pricing_reconciliation_report, top_performing_fund_report
SELECT *
FROM (SELECT report_year, report_month, count(*) AS report_rows, count(*) FILTER (price_break <> 0) AS nonzero_breaks,
             count(*) - count(price_break) AS null_breaks, coalesce(sum(abs(price_break)), 0) AS gross_break
      FROM pricing_reconciliation_report
      GROUP BY ALL)
JOIN (SELECT report_year, report_month, count(*) AS top_funds, min(fund_name) AS top_fund,
             max(rate_of_return) AS top_return
      FROM top_performing_fund_report
      GROUP BY ALL) USING (report_year, report_month)
