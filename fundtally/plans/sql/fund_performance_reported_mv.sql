-- uses: positions
WITH totals AS (
    SELECT fund_name, report_year, report_month, month_start,
           list_sum(list_sort(list(market_value))) AS mv_end, list_sum(list_sort(list(realised_pl))) AS realised_pl
    FROM positions
    GROUP BY ALL
), returns AS (
    SELECT t.fund_name, t.report_year, t.report_month, p.mv_end AS mv_start, t.mv_end, t.realised_pl,
           (t.mv_end - p.mv_end + t.realised_pl) / nullif(p.mv_end, 0) AS rate_of_return
    FROM totals AS t
    LEFT JOIN totals AS p ON p.fund_name = t.fund_name AND p.month_start + INTERVAL 1 MONTH = t.month_start
)
SELECT *, coalesce(rate_of_return = max(rate_of_return) OVER (PARTITION BY report_year, report_month), false) AS is_top
FROM returns
