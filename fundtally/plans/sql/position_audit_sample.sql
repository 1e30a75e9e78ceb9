-- uses: holdings
SELECT fund_name, report_year, report_month, instrument_id,
       (row_number()
            OVER (report ORDER BY sha256(concat_ws('|', fund_name, report_year, report_month, instrument_id))))::INT
           AS draw_no,
       market_value, count(*) OVER report / least(count(*) OVER report, 5) AS sample_weight
FROM holdings
WINDOW report AS (PARTITION BY fund_name, month_start)
QUALIFY draw_no <= 5
