-- uses: priced_positions
-- Terms are added in sorted order, so that equal funds get equal sums.
SELECT report_year, report_month, fund_name,
       list_sum(list_sort(list(bom_price * quantity))) AS mv_start,
       list_sum(list_sort(list(eom_price * quantity))) AS mv_end,
       list_sum(list_sort(list(realised_pl))) AS realised_pl
FROM priced_positions
GROUP BY ALL
