-- uses: pricing_breaks_detail
SELECT report_year, report_month,
       (rank() OVER (PARTITION BY report_year, report_month ORDER BY abs(value_impact) DESC))::INT AS impact_rank,
       fund_name, instrument_id, fund_price, ref_price, quantity, value_impact
FROM pricing_breaks_detail
WHERE value_impact <> 0
QUALIFY impact_rank <= 20
