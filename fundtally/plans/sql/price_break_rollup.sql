-- uses: pricing_breaks_detail
SELECT CASE grouping(fund_name, report_year) WHEN 0 THEN 'fund_month' WHEN 1 THEN 'fund' WHEN 2 THEN 'month'
            ELSE 'total' END AS group_level,
       fund_name, report_year, report_month, count(*) AS compared, count(DISTINCT instrument_id) AS instruments,
       count(*) FILTER (price_break <> 0) AS breaks,
       count(*) FILTER (abs(price_break) > 0.01 * abs(ref_price)) AS material_breaks,
       sum(abs(price_break * coalesce(quantity, 0))) AS gross_impact
FROM pricing_breaks_detail
WHERE price_break IS NOT NULL
GROUP BY GROUPING SETS ((fund_name, report_year, report_month), (fund_name), (report_year, report_month), ())
HAVING count(*) > 0
