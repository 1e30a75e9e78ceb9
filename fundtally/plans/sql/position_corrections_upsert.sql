-- uses: latest_offers, positions
SELECT * EXCLUDE (instrument_id, ninth_field, file_name, line_no, turn), file_name AS source_file FROM latest_offers
UNION ALL
SELECT positions.* EXCLUDE (instrument_id, month_start), NULL
FROM positions
ANTI JOIN latest_offers USING (fund_name, report_year, report_month, instrument_id)
