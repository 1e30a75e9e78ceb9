-- uses: material_breaks
SELECT fund_name, count(*) AS breaks, min(month_start) AS first_month, max(month_start) AS last_month,
       sum(coalesce(abs(value_impact), 0)) AS gross_impact
FROM material_breaks
GROUP BY fund_name
