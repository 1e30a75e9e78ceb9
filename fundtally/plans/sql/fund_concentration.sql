-- uses: holdings
SELECT fund_name, report_year, report_month, count(*) AS holdings, sum(exposure) AS gross_value,
       min(instrument_id) FILTER (place = 1) AS largest_instrument, max(weight) AS largest_weight,
       sum(weight) FILTER (place <= 10) AS top_ten_weight, sum(weight * weight) AS herfindahl
FROM (SELECT *, exposure / sum(exposure) OVER (PARTITION BY fund_name, month_start) AS weight,
             row_number() OVER (PARTITION BY fund_name, month_start ORDER BY exposure DESC, instrument_id) AS place
      FROM holdings
      WHERE exposure > 0)
GROUP BY ALL
