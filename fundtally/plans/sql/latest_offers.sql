-- uses: offered_positions
SELECT *
FROM offered_positions
WHERE instrument_id IS NOT NULL
QUALIFY turn = max(turn) OVER (PARTITION BY fund_name, report_year, report_month, instrument_id)
