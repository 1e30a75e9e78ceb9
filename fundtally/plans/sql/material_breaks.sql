-- uses: pricing_breaks_detail
SELECT *, make_date(report_year, report_month, 1) AS month_start
FROM pricing_breaks_detail
WHERE abs(price_break) > 0.01 * abs(ref_price)
